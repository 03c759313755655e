from tests.llm.samples import read_table_rows
from tickerflow.llm.__main__ import main


def test_save_writes_all_query_rows(spark, data_dir, tmp_path):
    main(["url_verdicts", "--data", data_dir, "--save", str(tmp_path / "verdicts")])
    assert spark.read.parquet(str(tmp_path / "verdicts")).count() == len(
        read_table_rows(data_dir, "pages")
    )
