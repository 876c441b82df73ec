import hashlib

from pyspark.sql.functions import col, lit

from factvintage.functions.identifiers import pad_cik, surrogate_key
from factvintage.functions.numbers import exceeds_tolerance, is_finite, is_scale_shift
from factvintage.functions.periods import is_iso_date
from factvintage.functions.validity import is_valid_on
from tests.builders import day, make_df


def evaluate(spark, schema, cases, expression):
    """Evaluate the expression on each key of `cases` and return an input-to-result dict for comparison."""
    rows = [key if isinstance(key, tuple) else (key,) for key in cases]
    results = make_df(spark, schema, rows).select(expression).collect()
    return {key: row[0] for key, row in zip(cases, results)}


def test_is_iso_date_accepts_only_valid_dates_in_strict_format(spark):
    malformed = (
        "2019",
        "2019-1-05",
        " 2019-01-05",
        "2019-01-05\n",
        "2019-01-5T",
        "２０１９-01-05",
    )
    invalid = ("2019-02-29", "2019-13-01", "0000-01-01", "", None)
    cases = {"2020-02-29": True, "1582-10-10": True} | dict.fromkeys(
        malformed + invalid, False
    )
    assert evaluate(spark, "text string", cases, is_iso_date("text")) == cases


def test_pad_cik_never_truncates(spark):
    cases = {
        "42": "0000000042",
        "": "0000000000",
        "123456789012": "123456789012",
        None: None,
    }
    assert evaluate(spark, "cik string", cases, pad_cik(col("cik"))) == cases


def test_surrogate_key_preserves_null_positions(spark):
    cases = {("a", None, day(0)): hashlib.md5(b"a||2020-01-01").hexdigest()}
    assert (
        evaluate(spark, "a string, b date, c date", cases, surrogate_key("a", "b", "c"))
        == cases
    )


def test_is_finite_rejects_nan_infinity_and_null(spark):
    cases = {
        0.0: True,
        -1e308: True,
        float("nan"): False,
        float("-inf"): False,
        None: False,
    }
    assert evaluate(spark, "value double", cases, is_finite(col("value"))) == cases


def test_tolerance_is_relative_to_larger_magnitude(spark):
    cases = {
        (0.0, 0.0): False,
        (0.0, 1e-9): True,
        (3.0, 4.0): False,
        (-2.9, -4.0): True,
    }
    expression = exceeds_tolerance(col("a"), col("b"), 0.25)
    assert evaluate(spark, "a double, b double", cases, expression) == cases


def test_scale_shifts_are_powers_of_a_thousand(spark):
    shifts = (1e3, 1e6, 1e9, 1e-3, -1e3, 10**3.019)
    non_shifts = (1.0, 100.0, 10**3.03, 0.0, None)
    cases = dict.fromkeys(shifts, True) | dict.fromkeys(non_shifts, False)
    expression = is_scale_shift(col("old"), lit(1.0), 0.02)
    assert evaluate(spark, "old double", cases, expression) == cases


def test_validity_intervals_are_half_open(spark):
    cases = {(day(5), day(6)): True, (day(4), day(5)): False, (day(5), None): True}
    assert (
        evaluate(spark, "valid_from date, valid_to date", cases, is_valid_on(day(5)))
        == cases
    )
