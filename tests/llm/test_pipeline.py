"""The corpus pipeline: no line is lost with a dropped copy, and every stage's decisions take effect. The texts are made up."""

import os

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from linkrank.llm import line_dedup


def line(name, words=12):
    return " ".join(f"{name}{n}" for n in range(words))


def documents(spark, texts):
    rows = [(i, t, "en", "web", 0) for i, t in texts]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(3)


def test_lines_of_dropped_copies_are_not_lost(spark):
    own = "\n".join(line(f"own{i}") for i in range(12))
    docs = documents(spark, [(1, own), (2, own + "\n" + line("shared")), (3, line("other", 40) + "\n" + line("shared")), (4, line("shared"))])
    cut = corpus_pipeline.drop_repeated_lines(spark, docs, "")
    left = {r.doc_id: r.text for r in corpus_pipeline.drop_near_duplicates(spark, cut, "").collect()}
    assert left[1] == own and left[3] == line("other", 40) + "\n" + line("shared") and left[4] == "" and 2 not in left


def test_first_occurrence_is_sought_among_documents_that_stay(spark):
    docs = documents(spark, [(1, "a\nb"), (2, "b\nc\nd"), (3, "c\nb"), (4, "d\nd"), (5, "e\ne")])
    groups = spark.createDataFrame([(1, 1), (2, 1), (3, 3)], "id long, component_id long")
    found = {(r.id, r.line_no): (r.first_id, r.kept) for r in line_dedup.repeated_lines(docs, groups=groups).collect()}
    assert found == {
        (1, 1): (1, True), (2, 0): (1, True), (3, 1): (1, False), (2, 1): (3, False), (3, 0): (3, True),
        (2, 2): (4, False), (4, 0): (4, True), (4, 1): (4, False), (5, 0): (5, True), (5, 1): (5, False)}


def test_whole_pipeline(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.001")
    for name in ("labels", "benchmark"):
        pq.write_table(pq.read_table(f"{folder}/{name}.parquet"), tmp_path / f"{name}.parquet")
    table = pq.read_table(f"{folder}/documents.parquet")
    item = pq.read_table(f"{folder}/benchmark.parquet")["text"][0].as_py()
    added = pa.table({"doc_id": [10_001, 10_002, 10_003], "text": [item, None, ""], "lang": ["en"] * 3, "source": ["web", None, "web"],
                      "n_chars": [len(item), 0, 0]}).cast(table.schema)
    pq.write_table(pa.concat_tables([table, added]), tmp_path / "documents.parquet")
    stages = [spark.read.parquet(str(tmp_path / "documents.parquet"))]
    for _, stage in corpus_pipeline.STAGES:
        stages.append(corpus_pipeline.saved(stage(spark, stages[-1], str(tmp_path)), "stage"))
    assert all(s.columns == stages[0].columns for s in stages[:-1])
    ids = [{r.doc_id for r in s.select("doc_id").collect()} for s in stages]
    assert all(after <= before for before, after in zip(ids, ids[1:])) and ids[-1]
    assert 10_001 not in ids[4]
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == len(ids[-1])
