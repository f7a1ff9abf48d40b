from __future__ import annotations

import pytest

from cardsieve.llm.exact_dedup import drop_exact_duplicates
from cardsieve.llm.frames import pack_rows, drop_rows_by_id
from cardsieve.llm.simhash import drop_near_duplicates
from cardsieve.runtime import tuning
from cardsieve.runtime.scratch import materialize
from tests.llm.samples import create_documents_df, generate_text
from tests.support import LARGE_SCALE_CONF, configured


@pytest.mark.parametrize(
    "settings", [{}, LARGE_SCALE_CONF], ids=["broadcast", "shuffled"]
)
def test_drops_exactly_the_given_row_ids(spark, settings):
    packed_df = materialize(pack_rows(spark.range(1_000, numPartitions=3)))
    to_drop_df = packed_df.filter("row.id % 7 = 0 AND row.id < 200 OR row.id >= 700")
    with configured(spark, settings):
        remaining_rows = (
            drop_rows_by_id(packed_df, to_drop_df.union(to_drop_df))
            .select("row.id")
            .collect()
        )
    assert sorted(row.id for row in remaining_rows) == [
        value for value in range(700) if value % 7 or value >= 200
    ]


@pytest.mark.parametrize("drop", [drop_exact_duplicates, drop_near_duplicates])
def test_texts_are_not_shuffled_when_duplicate_ids_exceed_broadcast_limit(
    spark, capsys, drop
):
    docs = create_documents_df(
        spark, [(doc_id, generate_text(doc_id % 500, 12)) for doc_id in range(1_500)]
    )
    with configured(spark, {**LARGE_SCALE_CONF, tuning.BROADCAST_BYTES: "1000"}):
        deduplicated_df = drop(docs)
        deduplicated_df.explain()
        assert sorted(row.doc_id % 500 for row in deduplicated_df.collect()) == list(
            range(500)
        )
    assert "hashpartitioning" not in capsys.readouterr().out
