"""Test corpus-wide key counts against ``collections.Counter``."""

from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from scorelake.llm import arrays, tallies
from scorelake.llm.tallies import BlockKeys, map_with_global_counts
from tests.llm.corpora import documents
from tests.support import collect_tuples


@pytest.mark.parametrize("n_tasks", [tallies.MAX_TASKS, 3])
def test_counts_are_independent_of_blocks_per_task(spark, monkeypatch, n_tasks):
    monkeypatch.setattr(tallies, "MAX_TASKS", n_tasks)
    numbers = [str(number) for number in Random(1).choices(range(300), k=600)]

    def extract_keys(block):
        return BlockKeys(arrays.mix64(block["text"].cast(pa.uint64()).to_numpy()))

    def attach_counts(block, global_counts):
        counts = global_counts.counts(extract_keys(block).keys).astype(np.int64)
        return pa.table({"doc_id": block["doc_id"], "n": counts})

    texts_df = documents(spark, enumerate(numbers)).select("doc_id", "text")
    counts_df = map_with_global_counts(
        texts_df, extract_keys, attach_counts, "doc_id long, n long", block_bytes=4_000
    )
    assert sorted(collect_tuples(counts_df)) == list(
        enumerate(map(Counter(numbers).get, numbers))
    )
    assert counts_df.rdd.getNumPartitions() <= n_tasks
