"""Chat template for rendering, parsing and tokenizing a conversation with a loss mask.

    <s>[SYS]Be brief.[/SYS][INST]Hi[/INST][ASST]Hello</s>[ROLE]tool[/ROLE]42[/TURN]

Each marker is one special token. Turn text is escaped by doubling backslashes and inserting one
after the first character of any marker. This is reversible and prevents text from opening or
closing a turn.
"""

import os
import re
from base64 import b64decode
from collections.abc import Collection, Iterable, Iterator
from pathlib import Path

import numpy as np
from tiktoken import Encoding

from lendlake.llm.arrays import sizes_to_offsets

Turn = tuple[str, str]

START = "<s>"
_ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ASST]", "</s>"),
}
_ROLE = "[ROLE]"
_END_ROLE = "[/ROLE]"
_END_TURN = "[/TURN]"
MARKERS = (START, *sum(_ROLE_MARKERS.values(), ()), _ROLE, _END_ROLE, _END_TURN)

DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
# Pre-tokenization pattern for byte-level BPE. A whitespace run is one piece, but is matched in
# atomic groups because backtracking over a very long run overflows the regex stack.
_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|(?>\s{1,1000}(?!\S))+|\s+"

_MARKER = re.compile("(" + "|".join(map(re.escape, MARKERS)) + ")")
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)


def escape(text: str) -> str:
    """Escape backslashes and markers so that the result contains no literal marker."""
    return _MARKER.sub(
        lambda match: match[0][0] + "\\" + match[0][1:], text.replace("\\", "\\\\")
    )


def unescape(text: str) -> str:
    """Restore text escaped by `escape`."""
    return _ESCAPED.sub(r"\1", text)


def render(
    turns: Iterable[Turn], add_start_token: bool = True
) -> tuple[str, np.ndarray]:
    """Return the rendered (role, text) turns and each text's UTF-8 byte span [start, end)."""
    pieces = [START if add_start_token else ""]
    for role, text in turns:
        prefix, suffix = _ROLE_MARKERS.get(role) or (
            _ROLE + escape(role) + _END_ROLE,
            _END_TURN,
        )
        pieces += [prefix, escape(text), suffix]
    offsets = sizes_to_offsets(np.array([len(piece.encode()) for piece in pieces]))
    return "".join(pieces), np.column_stack([offsets[2::3], offsets[3::3]])


def parse(rendered: str) -> Iterator[Turn]:
    """Parse text produced by `render` back into (role, text) turns."""
    role_by_suffix = {suffix: role for role, (_, suffix) in _ROLE_MARKERS.items()}
    pieces = _MARKER.split(rendered)
    for text, marker in zip(pieces[::2], pieces[1::2]):
        if marker == _END_ROLE:
            role_by_suffix[_END_TURN] = unescape(text)
        elif marker in role_by_suffix:
            yield role_by_suffix[marker], unescape(text)


class ChatTokenizer:
    """Byte-level BPE tokenizer that appends `MARKERS` to a tiktoken vocabulary as special tokens.

    `path` defaults to `DEFAULT_VOCABULARY` in `$TOKENIZER_DIR`.
    """

    def __init__(self, path: str | None = None):
        vocab_file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        lines = map(bytes.split, vocab_file.read_bytes().splitlines())
        ranks = {b64decode(token): int(rank) for token, rank in lines}
        marker_ids = {
            marker: max(ranks.values()) + i for i, marker in enumerate(MARKERS, 1)
        }
        self._encoding = Encoding(
            "chat",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=marker_ids,
        )
        self._token_bytes = np.zeros(self._encoding.n_vocab, np.int64)
        for token, rank in (ranks | marker_ids).items():
            self._token_bytes[rank] = len(token)

    def encode_with_offsets(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and byte offsets, where token i spans [offsets[i], offsets[i + 1])."""
        ids = np.array(self._encoding.encode(text, allowed_special="all"), np.int32)
        return ids, sizes_to_offsets(self._token_bytes[ids])

    def decode(self, ids: np.ndarray) -> str:
        return self._encoding.decode(ids.tolist())


def encode_turns(
    turns: list[Turn],
    tokenizer: ChatTokenizer,
    loss_roles: Collection[str],
    add_start_token: bool = True,
    learn_to_stop: bool = False,
) -> tuple[str, np.ndarray, np.ndarray]:
    """Return the rendered text, token ids and loss mask for `turns`.

    The mask selects tokens that overlap the text of a turn in `loss_roles`. With `learn_to_stop`,
    each span is extended by one byte to include the turn's end marker.
    """
    text, spans = render(turns, add_start_token)
    ids, offsets = tokenizer.encode_with_offsets(text)
    starts, ends = spans[[role in loss_roles for role, _ in turns]].T
    token_starts = np.searchsorted(offsets[1:], starts, side="right")
    token_ends = np.searchsorted(offsets[:-1], ends + learn_to_stop, side="left")
    mask = np.zeros(len(ids), bool)
    for start, end in zip(token_starts, token_ends):
        mask[start:end] = True
    return text, ids, mask
