"""The jobs from plain text files to results, on small files that the test writes."""

from __future__ import annotations

import hashlib
import os

import pytest
from pyspark.sql import functions as F

from pickwise.plans import evaluation

SETS = {
    3: {
        "a b+1.txt": ["yes 1:1 2:1 5:2", "no 3:1", "", "yes 1:1 2:1", "no 3:1 9:x", "no", "yes 1:1 4:0"],
        "c.txt": ["no 3:1 4:1", "yes 1:1 5:1", "no 2:0 3:1"] * 4,
    },
    8: {"d.txt": ["only 1:1", "only"]},
}


@pytest.fixture
def source(tmp_path):
    for d, files in SETS.items():
        os.makedirs(tmp_path / f"in/dataset_id={d}")
        for name, lines in files.items():
            (tmp_path / f"in/dataset_id={d}/{name}").write_text("".join(f"{x}\n" for x in lines))
    return str(tmp_path / "in")


def test_files_are_evaluated_for_each_share(spark, source):
    found = {(r["dataset_id"], r["train_share"]): r for r in evaluation.evaluate_files(spark, source, (0.0, 0.6, 1.0)).collect()}
    assert len(found) == 6
    names = [(f, n + 1, x) for f, lines in SETS[3].items() for n, x in enumerate(lines) if x and ":x" not in x]

    def cells(x):
        return x.split()[0], tuple(t for t in x.split()[1:] if not t.endswith(":0"))

    for share in (0.0, 0.6, 1.0):
        trains = [int(hashlib.md5(f"11:{f}:{n}".encode()).hexdigest()[:8], 16) < share * 2**32 for f, n, _ in names]
        seen = {cells(x) for (_, _, x), t in zip(names, trains) if t}
        row = found[3, share]
        assert (row["n_train"], row["n_test"]) == (sum(trains), len(trains) - sum(trains))
        assert row["n_unseen"] == sum(cells(x) not in seen for _, _, x in names)
        if share != 0.6:
            assert row["accuracy"] is None and row["auroc"] is None and row["aupr"] is None
        else:
            assert row["accuracy"] > 0.7
    assert found[8, 0.6]["auroc"] is None
