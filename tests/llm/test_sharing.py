"""Tests that broadcasts deserialize in a Python process that cannot import this package."""

import pickle
import subprocess
import sys
from types import SimpleNamespace

import numpy as np

from lendlake.llm.license_templates import TEMPLATES
from lendlake.llm.licenses import LicenseMatcher
from lendlake.llm.sharing import share

# SparkSession stub whose broadcast() returns the serialized bytes that Spark would send.
FAKE_SPARK = SimpleNamespace(sparkContext=SimpleNamespace(broadcast=pickle.dumps))


def test_broadcast_serializes_classes_by_value(tmp_path):
    worker_script = "import pickle, sys; print(pickle.load(sys.stdin.buffer).find('All rights reserved'))"
    payload = share(FAKE_SPARK, LicenseMatcher(TEMPLATES, 0.9))
    isolated_cmd = [sys.executable, "-I", "-c", worker_script]
    assert b"All-Rights-Reserved" in subprocess.check_output(
        isolated_cmd, input=payload, cwd=tmp_path
    )


def test_broadcast_compresses_sparse_matrix():
    matrix = np.eye(1_000)
    payload = share(FAKE_SPARK, matrix)
    assert (
        len(payload) < matrix.nbytes / 100 and (pickle.loads(payload) == matrix).all()
    )
