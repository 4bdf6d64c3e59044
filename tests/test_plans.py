from storecast.plans import curate, retrieval


def _plan(df, capsys):
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_curation_stays_on_the_jvm_and_windows_by_block(spark, sf01, capsys):
    plan = _plan(curate.curate(curate.read_raw_sales(spark, sf01)), capsys)
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
    assert "hashpartitioning(_block" in plan


def test_search_reads_only_needed_columns(spark, sf01, capsys):
    plan = _plan(retrieval.cosine_hits(spark, sf01), capsys)
    docs_scan = [line for line in plan.splitlines() if "FileScan parquet [doc_id" in line]
    assert docs_scan and "content#" not in docs_scan[0].split("]")[0]
