"""What jobs leave behind in the shared work folder."""

from __future__ import annotations

import os

from gateflow.llm.line_dedup import line_groups
from gateflow.llm.ngram_join import ngram_components
from gateflow.session import work_dir


def _tables(spark) -> set[str]:
    root = work_dir(spark).removeprefix("file:")
    return set(os.listdir(root)) if os.path.isdir(root) else set()


def test_finding_groups_leaves_only_the_result_on_disk(spark):
    texts = ["one two three four five", "one two three four five", "six seven eight nine ten\none two three four five"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for job in (ngram_components, line_groups):
        before = _tables(spark)
        assert job(docs).count() >= len(texts)
        assert len(_tables(spark) - before) == 1
