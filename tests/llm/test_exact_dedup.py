"""Deduplication by block ID groups texts if and only if they are equal."""

import hashlib
import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F
from pyspark.sql.functions import lit, xxhash64

from salesmart.llm.exact_dedup import find_exact_duplicates, assign_value_ids
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import table


def brute_force_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    for text, ids in groups.items():
        ids.sort(key=lambda doc_id: (doc_id is None, doc_id))
        digest = hashlib.sha256(text.encode()).hexdigest()
        yield from (
            (doc_id, ids[0], len(ids), n == 0, digest) for n, doc_id in enumerate(ids)
        )


def assert_equals_brute_force(spark, rows, **options):
    actual_df = find_exact_duplicates(documents(spark, rows), **options).drop(
        "text_key"
    )
    assert Counter(map(tuple, actual_df.collect())) == Counter(brute_force_dedup(rows))


def test_value_ids_are_one_to_one_despite_partition_key_collisions(spread_spark):
    rng = random.Random(0)
    values = [b"hot"] * 400 + [rng.randbytes(rng.randrange(2)) for _ in range(400)]
    df = table(spread_spark, "id long, value binary", list(enumerate(values)))
    for partition_key in (xxhash64("value"), F.length("value"), lit(0)):
        assignments = {
            (values[row.id], row.name)
            for row in assign_value_ids(df, partition_key).collect()
        }
        assert (
            len(assignments)
            == len(set(values))
            == len({value_id for _, value_id in assignments})
        )


def test_texts_that_share_most_blocks(spread_spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices("aaaab \né", k=rng.randrange(9))) for _ in range(600)]
    texts += (
        ["a" * length for length in range(17)] + ["hot text"] * 300 + EDGE_CASE_TEXTS
    )
    duplicate_id_rows = [
        (5, texts[5]),
        (5, "same id"),
        (None, "hot text"),
        (None, "no id"),
        (None, "no id"),
    ]
    assert_equals_brute_force(
        spread_spark, [*enumerate(texts), *duplicate_id_rows], block_bytes=4
    )


def test_distinguishes_long_texts_by_last_character(spark):
    text = generate_text(0, 3000) * 300
    rows = [(3, text + "a"), (2, text + "b"), (1, text.replace(" ", " \n") + "a")]
    assert_equals_brute_force(spark, rows)


def test_empty_input(spark):
    assert_equals_brute_force(spark, [])
