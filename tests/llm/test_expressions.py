import random
import re
from itertools import accumulate

from pyspark.sql.functions import col, lit

from riskgrove.functions.arrays import prefix_sums
from riskgrove.llm.expressions import find_match_spans, text_or_empty
from riskgrove.sources.tables import local_table
from tests.comparison import to_tuples
from tests.llm.made_up_texts import make_numbered_documents


def test_prefix_sums_for_varying_array_lengths(spark):
    arrays = [list(range(3, 3 + size)) for size in range(70)]
    df = local_table(spark, "numbers array<int>", zip(arrays))
    actual = to_tuples(df.select(prefix_sums(col("numbers"))))
    assert actual == [(list(accumulate(numbers)),) for numbers in arrays]


def test_match_spans_use_code_point_offsets(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices("aab é🙂\n", k=rng.randrange(40))) for _ in range(300)]
    actual = (
        make_numbered_documents(spark, texts)
        .select(find_match_spans(col("text"), "a+b?"))
        .collect()
    )
    expected = [
        [(m[0], *m.span()) for m in re.finditer("a+b?", text)] for text in texts
    ]
    assert [list(map(tuple, row[0])) for row in actual] == expected


def test_replaces_invalid_utf8_bytes(spark):
    malformed = spark.range(1).select(lit(b"a\xffb").cast("string").alias("text"))
    assert to_tuples(malformed.select(text_or_empty())) == [("a\ufffdb",)]
