"""Common stop words for English, German, French and Spanish."""

_BY_LANGUAGE = {
    "en": """a an and are as at be but by for from had has have he in is it not of on or she that
        the they this to was we were which with you""",
    "de": """als am auch auf aus bei das dem den der des die ein eine er es für hat im in ist mit
        nach nicht sich sie sind und von wird zu""",
    "fr": """au aux avec ce dans de des du elle en est et il la le les mais ne nous par pas plus
        pour que qui se sont sur un une à""",
    "es": """al como con de del el en es la las lo los más no para pero por que se sin son su sus
        un una y""",
}

STOP_WORDS = frozenset(
    word for words in _BY_LANGUAGE.values() for word in words.split()
)
