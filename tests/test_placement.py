from factvintage.models.placement import profile_registrants

SCHEMA = "ticker string, filer_cik string, raw_rows long, peak_rows long, cik string"
REGISTRANTS = [
    ("BIG", "01", 90, 50, "01"),
    ("BIG", "02", 90, 50, "01"),
    ("LOW", "03", 9, 5, "03"),
]


def test_profiling_finds_hot_ciks_and_sizes_lookup_from_rekeyed_registrants_only(
    spark, strained
):
    lookup_row_bytes = len("BIG" + "02" + "01") + 3 * 16
    assert profile_registrants(strained.createDataFrame(REGISTRANTS, SCHEMA)) == (
        ["01"],
        lookup_row_bytes,
    )
    assert profile_registrants(spark.createDataFrame(REGISTRANTS, SCHEMA)) == (
        [],
        lookup_row_bytes,
    )


def test_lookup_size_is_zero_without_rekeyed_registrants(spark):
    assert profile_registrants(spark.createDataFrame(REGISTRANTS[:1], SCHEMA)) == (
        [],
        0,
    )
    assert profile_registrants(spark.createDataFrame([], SCHEMA)) == ([], 0)
