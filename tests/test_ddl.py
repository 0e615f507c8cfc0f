from casebook.sources.ddl import create_tables, drop_tables


def test_create_and_drop_tables(spark, sf0001):
    create_tables(spark, sf0001)
    try:
        assert spark.table("ongs").count() == spark.read.parquet(f"{sf0001}/ongs.parquet").count()
        assert dict(spark.table("incidents").dtypes)["value"] == "decimal(8,2)"
    finally:
        drop_tables(spark)
    assert not spark.catalog.tableExists("ongs")
