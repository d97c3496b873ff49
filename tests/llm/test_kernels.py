from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.functions import expr

from tests.llm.corpus import create_documents_df
from tests.tables import collect_rows, collect_sorted_rows
from tillhouse.llm import kernels
from tillhouse.llm.fitting import sample_texts


def test_kernels_receive_bounded_slices_without_splitting_rows(spark):
    slice_size = kernels.SLICE_SIZE
    text_col = expr(
        f"repeat('é', IF(id = 5, {slice_size}, {slice_size // 16})) AS text"
    )
    docs = spark.range(40, numPartitions=1).select("id", text_col)

    def measure_slice(texts: pa.Array) -> pa.StructArray:
        return kernels.to_struct(
            own=pc.utf8_length(texts), rows=pa.repeat(len(texts), len(texts))
        )

    stats_df = kernels.with_struct_fields(
        docs, kernels.apply_arrow_kernel(measure_slice, "own int, rows bigint", "text")
    )
    stats = collect_sorted_rows(stats_df.select("id", "own", "rows"))
    assert [length for _, length, _ in stats] == [
        slice_size if n == 5 else slice_size // 16 for n in range(40)
    ]
    assert max(num_rows for *_, num_rows in stats) == 8


def test_kernel_can_request_smaller_slices(spark):
    slice_size = kernels.SMALL_SLICE_SIZE
    docs = spark.range(10, numPartitions=1).selectExpr(
        f"repeat('a', {slice_size // 4}) AS text"
    )
    row_counts_df = kernels.map_arrow_slices(
        docs, lambda t: pa.record_batch({"n": [len(t)]}), "n bigint", slice_size
    )
    assert collect_rows(row_counts_df) == [(4,), (4,), (2,)]


def test_invalid_utf8_is_converted_to_replacement_characters(spark):
    # The invalid UTF-8 is synthetic test data.
    docs = spark.sql("SELECT string(X'61FF62') AS text")
    assert collect_rows(docs.select(kernels.sanitize_text())) == [("a�b",)]


def test_sample_is_capped_per_label_and_deduplicated_by_text_and_id(spark):
    rows = [(n, f"text {n}", "many") for n in range(50)]
    rows += [(n, "copy", "few") for n in range(50, 60)]
    rows += [(70, f"one id {n}", "shared") for n in range(20)]
    docs = create_documents_df(spark, rows)
    sample_df = sample_texts(
        docs, docs.selectExpr("doc_id", "lang AS label"), per_label=5
    )
    assert collect_sorted_rows(sample_df.groupBy("label").count()) == [
        ("few", 1),
        ("many", 5),
        ("shared", 1),
    ]
