from carrel.plans.layouts import loan_details


def test_loan_details_is_written_with_zstd_compression(spark, small, output):
    loan_details(spark, small, output=output)
    assert {file.suffixes[-2] for file in output.rglob("*.parquet")} == {".zstd"}
