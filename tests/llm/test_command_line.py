"""Tests for the corpus jobs' command-line interface."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from loantide.llm.__main__ import JOBS, main
from tests.support import collect_sorted_rows


def test_job_writes_output_and_refuses_to_overwrite(spark, tmp_path):
    docs = pa.table({"doc_id": [1, 2, 3], "text": ["a b", "a\nb", "c"]})
    pq.write_table(docs, tmp_path / "documents.parquet")
    args = ["exact_copies", str(tmp_path), "--output", str(tmp_path / "copies")]
    main(args)
    with pytest.raises(AnalysisException, match="already exists"):
        main(args)
    output = pq.read_table(tmp_path / "copies")
    assert collect_sorted_rows(output, "doc_id", "keep_id") == [(1, 1), (2, 1), (3, 3)]


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(job.__name__ in help_text for job in JOBS)
