"""Test column expressions on edge cases and against pure-Python equivalents."""

import re
from datetime import datetime
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from feedgauge.functions import dates, numbers, text
from tests.support import NOW, make_df

few_examples = settings(max_examples=15, deadline=None, database=None)


def evaluate_expression(spark, expression, values, data_type="string"):
    df = make_df(spark, list(enumerate(values)), f"position int, value {data_type}")
    result_df = df.select("position", expression(col("value")).alias("result"))
    return result_df.toArrow().sort_by("position")["result"].to_pylist()


def assert_expression_cases(spark, expression, cases, data_type="string"):
    assert (
        dict(zip(cases, evaluate_expression(spark, expression, list(cases), data_type)))
        == cases
    )


def test_to_count_truncates_decimals_and_maps_invalid_input_to_zero(spark):
    numeric = {
        "152": 152,
        " 7 ": 7,
        "1.9": 1,
        "-1.9": -1,
        "1e3": 1000,
        "+8": 8,
        "5.": 5,
        "007": 7,
    }
    scaled = {
        "15e-1": 1,
        ".5e1": 5,
        "0.00012E+5": 12,
        "0." + "9" * 40: 0,
        "0" * 30 + "4": 4,
    }
    boundary = {
        str(2**63 - 1): 2**63 - 1,
        f"{-(2**63)}.9": -(2**63),
        str(2**63): 0,
        "1e99999999999": 0,
    }
    invalid = [
        "1,234",
        "1 234",
        "1.2K",
        "5d",
        "NaN",
        "inf",
        "0x1F",
        "7\n",
        "\t7",
        ".",
        "-",
        "1e",
        "",
        None,
    ]
    assert_expression_cases(
        spark, numbers.to_count, numeric | scaled | boundary | dict.fromkeys(invalid, 0)
    )


@few_examples
@given(
    st.lists(
        st.from_regex(
            r" ?[+-]?([0-9]{1,21}\.?[0-9]{0,9}|\.[0-9]+)([eE][+-]?[0-9]{1,2})?",
            fullmatch=True,
        ),
        min_size=30,
    )
)
def test_to_count_matches_python_decimal(spark, values):
    exact = [int(Decimal(value)) for value in values]
    expected = [number if -(2**63) <= number < 2**63 else 0 for number in exact]
    assert evaluate_expression(spark, numbers.to_count, values) == expected


def test_follower_count_parses_captions(spark):
    parseable = {
        "9\N{NARROW NO-BREAK SPACE}517\N{NO-BREAK SPACE}abonnés": 9517,
        "1,234 followers": 1234,
        "1 234\n followers": 1234,
        "1follower": 1,
        "1.234 followers": 234,
        "500 relations · 12 followers, 99 followers": 12,
    }
    unparseable = [
        "10K followers",
        "500 Followers",
        "5, followers",
        "9" * 20 + " followers",
        "",
        None,
    ]
    assert_expression_cases(
        spark, numbers.follower_count, parseable | dict.fromkeys(unparseable)
    )


def test_rounds_down_to_power_of_ten(spark):
    cases = {-5: 0, 0: 0, 1: 1, 9: 1, 10: 10, 999: 100, 1000: 1000, 10**18 - 1: 10**17}
    assert_expression_cases(spark, numbers.power_of_ten_below, cases, "bigint")


def test_to_timestamp_parses_only_valid_timestamps(spark):
    valid = {
        "2026-03-29 02:30:00": datetime(2026, 3, 29, 2, 30),
        "2024-02-29 23:59:59.5": datetime(2024, 2, 29, 23, 59, 59, 500_000),
        "0001-01-01 00:00:00": datetime.min,
    }
    out_of_range = [
        "2026-02-29 00:00:00",
        "2026-01-01 24:00:00",
        "2026-01-01 00:00:60",
        "0000-01-01 00:00:00",
    ]
    malformed = [
        "2026",
        "2026-01-01",
        "2026-01-01T00:00:00",
        "2026-01-01 00:00:00\n",
        "Publié ",
        None,
    ]
    assert_expression_cases(
        spark, dates.to_timestamp, valid | dict.fromkeys(out_of_range + malformed)
    )


def test_age_labels_resolve_relative_to_capture_time(spark):
    def resolve_age_label(label):
        captured_at = lit(f"{NOW}.75").cast("timestamp_ntz")
        return dates.format_timestamp(
            dates.estimate_publication_time(label, captured_at)
        )

    parseable = {
        "5 min": "2025-04-25 12:59:00",
        "3\N{NO-BREAK SPACE}H ": "2025-04-25 10:04:00",
        "-1 h": "2025-04-25 14:04:00",
        "2 d": "2025-04-23 12:00:00",
        "1 w": "2025-04-18 12:00:00",
        "2 mois": "2025-02-24 12:00:00",
        "2 months": "2025-04-25 11:04:00",
        "30 secondes": "2025-03-26 12:00:00",
        "635 h": "2025-03-30 02:04:00",
        f"{NOW.toordinal() - 1} d": "0001-01-01 12:00:00",
    }
    unparseable = [
        "3h",
        "3 j",
        "2 sem.",
        "1.5 h",
        "il y a 3 h",
        "Publié ",
        "N/A",
        "3 h N/A",
        "",
    ]
    out_of_range = [
        f"{NOW.toordinal()} d",
        "-3000000 d",
        "99999999999 mois",
        "9" * 30 + " min",
    ]
    assert_expression_cases(
        spark, resolve_age_label, parseable | dict.fromkeys(unparseable + out_of_range)
    )


def test_time_of_day_buckets(spark):
    buckets = {
        "Soir": (0, 5, 20, 23),
        "Tôt le matin": (6, 8),
        "Milieu de matinée": (9, 11),
        "Après-midi": (12, 16),
        "Fin de journée": (17, 19),
        None: (None,),
    }
    assert_expression_cases(
        spark,
        dates.time_of_day,
        {h: name for name, hours in buckets.items() for h in hours},
        "int",
    )


def test_day_of_week_starts_on_monday(spark):
    cases = {datetime(2025, 4, 21): 1, datetime(2025, 4, 27, 23, 59): 7, None: None}
    assert_expression_cases(spark, dates.day_of_week, cases, "timestamp_ntz")


def test_hashtag_boundaries(spark):
    cases = {
        "#a#b ##c": ["#a", "#b", "#c"],
        "#l’eau u/#frag": ["#l", "#frag"],
        "#Bénin #x² #1_a #霧": ["#Bénin", "#x²", "#1_a", "#霧"],
        "#e\N{COMBINING ACUTE ACCENT}t": ["#e"],
        "# #🙂": [],
    }
    assert_expression_cases(spark, text.hashtags, cases)


@few_examples
@given(
    st.lists(
        st.text("#aÉß霧²_ \n'🙂\N{NO-BREAK SPACE}\N{COMBINING ACUTE ACCENT}"),
        min_size=30,
    )
)
def test_text_features_match_python(spark, texts):
    assert evaluate_expression(spark, text.hashtags, texts) == [
        re.findall(r"#\w+", body) for body in texts
    ]
    assert evaluate_expression(spark, text.text_length, texts) == [
        body.count(" ") + 1 for body in texts
    ]


def test_text_normalization_ignores_hashtags_case_and_punctuation(spark):
    assert_expression_cases(
        spark,
        text.wording,
        {"Hello, #x_y WORLD_2!": "hello world 2", "#only #tags": ""},
    )


@few_examples
@given(st.lists(st.text("#aZé霧²_ ,\n🙂\N{COMBINING ACUTE ACCENT}"), min_size=30))
def test_text_normalization_matches_python(spark, texts):
    tokenized = (re.findall(r"[^\W_]+", re.sub(r"#\w+", "", body)) for body in texts)
    assert evaluate_expression(spark, text.wording, texts) == [
        " ".join(words).lower() for words in tokenized
    ]


def test_text_normalization_collapses_long_separator_run_to_one_space(spark):
    assert evaluate_expression(
        spark, text.wording, ["a" + " #tag 🙂," * 100_000 + "b"]
    ) == ["a b"]


def test_fingerprint_avoids_delimiter_collisions(spark):
    pairs_df = make_df(
        spark,
        [("a:1", "b"), ("a", "1:b"), ("a:1:b", ""), ("a", "1:b")],
        "x string, y string",
    )
    assert pairs_df.select(text.fingerprint(col("x"), col("y"))).distinct().count() == 3
