import bz2
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from kestrel.operators import vectors as vec
from kestrel.plans import links


def write(path, text, compress=False):
    data = text.encode("utf-8")
    with open(path, "wb") as f:
        f.write(bz2.compress(data) if compress else data)


def test_vector_files(spark):
    d = tempfile.mkdtemp(prefix="kestrel-vectors-")
    write(f"{d}/train.csv", "1.5,2,1\n0.5,1,0\n")
    write(f"{d}/rows.csv", "1.5,2,?\nx,1,?\n")
    valid, _ = vec.read_labeled_vectors(spark, f"{d}/train.csv")
    assert valid.count() == 2
    rows, bad = vec.read_unlabeled_vectors(spark, f"{d}/rows.csv", width=3)
    assert [r.features for r in rows.collect()] == [[1.5, 2.0]] and bad.count() == 1
