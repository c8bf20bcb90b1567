"""Test the command-line interface for corpus queries."""

from lintel.llm.__main__ import main
from tests.llm.corpus import make_documents
from tests.support import assert_rows


def test_query_writes_result_to_target(spark, tmp_path, target):
    make_documents(spark, [(1, "some words"), (2, "Some words")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    main(["near_duplicate_documents", "--source", str(tmp_path), "--target", target])
    assert_rows(
        spark.read.parquet(target).select("doc_id", "component_id"), [(1, 1), (2, 1)]
    )
