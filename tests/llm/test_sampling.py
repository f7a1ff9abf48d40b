from __future__ import annotations

from cardsieve.llm.sampling import bounded_sample, collect_texts, is_held_out
from tests.llm.samples import create_documents_df, held_out


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    rows = [(doc_id, "ten bytes!") for doc_id in range(2_000)]
    single_partition, multi_partition = (
        sorted(
            bounded_sample(
                create_documents_df(spark, rows, num_partitions), 50
            ).collect()
        )
        for num_partitions in (1, 7)
    )
    assert single_partition == multi_partition and len(single_partition) == 50
    assert (
        collect_texts(
            bounded_sample(create_documents_df(spark, rows), 50), max_bytes=200
        ).num_rows
        == 20
    )


def test_holdout_selects_one_third_of_ids_and_excludes_null(spark):
    ids = [*range(-5, 40), None]
    actual = dict(
        create_documents_df(spark, [(doc_id, "") for doc_id in ids])
        .select("doc_id", is_held_out())
        .collect()
    )
    assert actual == {doc_id: doc_id is not None and held_out(doc_id) for doc_id in ids}
