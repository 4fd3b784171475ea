"""Row numbers that joins rely on."""

from waybill.llm.chunk_recipes import drop_exact_duplicates
from waybill.llm.line_windows import remove_repeated_lines
from waybill.llm.prob_minhash import drop_near_duplicates
from waybill.llm.semantic_decontamination import drop_contaminated
from waybill.llm.sentence_spans import remove_repeated_sentences
from waybill.llm.tables import ROW, numbered


def test_rows_keep_their_numbers_when_spark_has_fewer_cores(spark, tmp_path):
    path, setting = str(tmp_path / "rows"), "spark.sql.leafNodeDefaultParallelism"
    spark.range(20_000).repartition(12).write.parquet(path)
    try:
        spark.conf.set(setting, "12")
        rows = numbered(spark.read.parquet(path))
        before = {r.id: r[ROW] for r in rows.select("id", ROW).collect()}
        spark.conf.set(setting, "2")
        after = {r.id: r[ROW] for r in rows.select(ROW, "id").collect()}
    finally:
        spark.conf.unset(setting)
    assert before == after and len(set(before.values())) == 20_000


def test_columns_of_any_name_come_back_unchanged(spark):
    names = ["_row_number", "_repeated", "_cut", "removed_parts", "document", "a b.c", "node", "kept"]
    rows = [(k, f"one {k}\ntwo {k}\nthree {k}. Four {k}.", *[f"{n} {k}" for n in names]) for k in range(3)]
    documents = spark.createDataFrame(rows, ["doc_id", "text", *names])
    items = spark.createDataFrame([(1, "an item that no document holds at all")], "item_id long, text string")
    for found in (remove_repeated_lines(documents), remove_repeated_sentences(documents), drop_exact_duplicates(documents),
                  drop_near_duplicates(documents), drop_contaminated(documents, items)):
        assert found.columns[:len(documents.columns)] == documents.columns
        assert sorted(tuple(r)[:len(documents.columns)] for r in found.collect()) == rows
