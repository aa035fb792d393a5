import math
import re
import struct
from datetime import date, datetime
from itertools import product

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col, lit

from feedlens.functions import distributions, text, times, tsv
from feedlens.functions.hashing import hash_bucket
from feedlens.functions.metrics import ctr, round_ratio
from feedlens.operators.frames import create_literal_df
from tests.support import records, session_with


def evaluate(spark, expression, dtype: str, values) -> list:
    """Evaluate an expression over column ``x`` and return one result per input value."""
    df = create_literal_df(spark, [(value,) for value in values], f"x {dtype}")
    return [row["y"] for row in records(df.select(expression.alias("y")))]


@pytest.mark.parametrize(
    "id_bytes, layout, first_five",
    [(4, "<I", [47, 12, 7, 19, 31]), (8, "<Q", [19, 10, 15, 25, 15])],
)
def test_hash_buckets_match_reference_xxhash64(spark, id_bytes, layout, first_five):
    ids = [*range(1, 500), 0, -1, 2**31, 2**32 - 1, 2**63 - 1, -(2**63)]
    buckets = evaluate(spark, hash_bucket("x", 50, id_bytes), "long", ids)
    packed = [struct.pack(layout, number % 256**id_bytes) for number in ids]
    assert buckets == [xxhash.xxh64_intdigest(raw) % 50 for raw in packed]
    assert buckets[:5] == first_five


@pytest.mark.parametrize("zone", ["UTC", "America/St_Johns"])
def test_dates_and_slots_use_utc_regardless_of_session_time_zone(spark, zone):
    session = session_with(spark, {"spark.sql.session.timeZone": zone})
    timestamps = [
        datetime(2022, 7, 1),
        datetime(2022, 6, 30, 23, 59, 59, 999999),
        datetime(1969, 12, 31, 23, 59, 59, 500000),
    ]

    def evaluate_timestamps(expression):
        return evaluate(session, expression, "timestamp", timestamps)

    assert evaluate_timestamps(times.utc_date("x")) == [ts.date() for ts in timestamps]
    assert evaluate_timestamps(times.format_time_of_day(times.slot_start("x"))) == [
        "00:00",
        "23:45",
        "23:45",
    ]
    assert evaluate_timestamps(times.slot_end("x"))[1:] == [
        datetime(2022, 7, 1),
        datetime(1970, 1, 1),
    ]
    assert evaluate_timestamps(times.day_start(times.utc_date("x")))[1] == datetime(
        2022, 6, 30
    )
    assert evaluate_timestamps(times.month_start(times.utc_date("x")))[1] == date(
        2022, 6, 1
    )


def test_ctr_is_null_for_zero_or_null_denominator(spark):
    assert evaluate(spark, ctr(lit(3), "x"), "long", [0, None, 2]) == [None, None, 1.5]


def test_ratios_are_scaled_and_then_rounded_half_to_even(spark):
    ratios = [
        likes / views for views in range(1, 201) for likes in range(0, views + 1, 3)
    ]
    assert evaluate(spark, round_ratio("x"), "double", ratios) == list(
        np.round(ratios, 2)
    )


def test_formats_metrics_in_message(spark):
    message_col = text.format_message(
        lit("Day"),
        {"a": text.format_two_decimals("x"), "b": text.format_percentage("x")},
    )
    assert evaluate(spark, message_col, "double", [0.125, None]) == [
        "Day\na: 0.12\nb: 12.50%",
        "Day\na: n/a\nb: n/a",
    ]


@pytest.mark.parametrize(
    "t, dof, p_value",
    [
        (2.228139, 10, 0.05),
        (-1, 1, 0.5),
        (0, 3, 1),
        (1.959964, 1e9, 0.05),
        (1e-4, 1e9, 0.9999202),
    ],
)
def test_student_t_two_sided_p_value(spark, t, dof, p_value):
    p_value_col = distributions.student_two_sided_p("x", lit(dof))
    assert evaluate(spark, p_value_col, "double", [t, None]) == [
        pytest.approx(p_value, rel=1e-5),
        None,
    ]


def test_normal_and_chi_square_p_values(spark):
    normal = evaluate(
        spark, distributions.normal_two_sided_p("x"), "double", [1.959964, -1, 30]
    )
    assert normal == pytest.approx(
        [0.05, 1, math.erfc(30 / math.sqrt(2))], rel=1e-6, abs=0
    )
    chi_square = evaluate(
        spark, distributions.chi_square_p(lit(3.0), "x"), "int", [2, 0]
    )
    assert chi_square == [pytest.approx(math.exp(-1.5)), None]


def _all_texts(alphabet: str, max_length: int) -> list[str]:
    return [
        "".join(chars)
        for n in range(max_length + 1)
        for chars in product(alphabet, repeat=n)
    ]


def test_tsv_escaping_round_trips(spark):
    texts = _all_texts("\\tnN'\t\n\r", 4)
    round_trip = tsv.unescape(tsv.escape(col("x")), tsv.FILE_ESCAPES)
    assert evaluate(spark, round_trip, "string", texts) == texts


def test_tsv_unescapes_left_to_right(spark):
    fields = _all_texts("\\tnr'", 5)
    replacements = {"t": "\t", "n": "\n", "'": "'", "\\": "\\"}
    expected = [
        re.sub(r"\\([tn'\\])", lambda match: replacements[match[1]], f) for f in fields
    ]
    unescaped = tsv.unescape(col("x"), tsv.EXTRACT_ESCAPES)
    assert evaluate(spark, unescaped, "string", fields) == expected
