"""Sources and sinks in fresh folders: import, refusal, resume, replace,
report publishing and JSON export parsing."""

import pytest
from pyspark.sql import functions as F

from langmood.operators.ingest import annotate_comments, annotate_comments_with_model, duplicate_raw_rows, filter_has_keyword, import_funnel_counts
from langmood.operators.quality import validate_stored_comments
from langmood.operators.sentences import keywords_per_body
from langmood.plans import importer
from langmood.plans.raw_text import upsert_latest
from langmood.schemas import RAW_COMMENT_SCHEMA
from langmood.sources.store import (
    TableExistsError,
    completed_tables,
    publish_report,
    read_report,
    scan_stored,
    write_table_dirs,
)
from langmood.streaming.sinks import BatchTableDirs
from langmood.vocabulary import Vocabulary, terms_from_table

VOCAB = Vocabulary(lexicon={"love": 2, "hate": -2, "slow": -1})


def raw_rows(spark, rows):
    import datetime as dt

    t = dt.datetime(2010, 1, 2)
    full = [(i, src, sub, "a", "1262304000", sc, "0", body, t) for i, (src, sub, sc, body) in enumerate(rows)]
    return spark.createDataFrame(full, RAW_COMMENT_SCHEMA)


def test_import_writes_one_dir_per_table_and_refuses_existing(spark, workdir):
    raw = raw_rows(
        spark,
        [
            ("p:d.2009", "Scala", "5", "I love Scala!"),
            ("p:d.2009", "scala", "x", "Java."),
            ("p:d.2010", "java", "-3", "I hate Java, Java is slow."),
            ("p:d.2010", "pics", "1", "Java."),
        ],
    )
    root = f"{workdir}/store"
    written = importer.import_tables(raw, VOCAB, root)
    assert written == ["2009", "2010"]
    got = sorted((r.table_name, r.subreddit, r.score, r.keywordList, r.sentiment) for r in scan_stored(spark, root).collect())
    assert got == [("2009", "scala", 5, "scala", "4"), ("2010", "java", -3, "java,java", "0")]
    assert scan_stored(spark, root, ["2010"]).count() == 1
    with pytest.raises(TableExistsError):
        importer.import_tables(raw, VOCAB, root, ["p:d.2009"])
    assert scan_stored(spark, root).count() == 2


def test_same_table_name_rejected_before_write(spark, workdir):
    raw = raw_rows(spark, [("p:a.t", "scala", "1", "Scala."), ("p:b.t", "scala", "1", "Scala.")])
    with pytest.raises(ValueError):
        importer.import_tables(raw, VOCAB, f"{workdir}/store", ["p:a.t", "p:b.t"])
    assert scan_stored(spark, f"{workdir}/store").count() == 0


def test_strict_mode_fails_on_bad_fields(spark, workdir):
    raw = raw_rows(spark, [("p:d.1", "scala", "1e3", "Scala.")])
    with pytest.raises(Exception):
        importer.import_tables(raw, VOCAB, f"{workdir}/store", strict=True)
    assert importer.import_tables(raw, VOCAB, f"{workdir}/store2") == ["1"]
    assert scan_stored(spark, f"{workdir}/store2").count() == 0


def test_resume_redoes_only_incomplete_tables(spark, workdir):
    raw = raw_rows(spark, [("p:d.1", "scala", "1", "Scala."), ("p:d.2", "scala", "2", "Java."), ("p:d.3", "java", "3", "Go.")])
    root = f"{workdir}/store"
    importer.import_tables(raw, VOCAB, root, ["p:d.1"])
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        # a half-written directory for table 2: wrong rows and no success marker
        spark.createDataFrame([("junk", "a", 0, 0, 0, "java", "")], "subreddit string, author string, createdTimestamp bigint, score bigint, timesGilded bigint, keywordList string, sentiment string").write.parquet(f"{root}/2")
    finally:
        conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    written = importer.import_tables(raw, VOCAB, root, ["p:d.1", "p:d.2", "p:d.3"], mode="resume")
    assert written == ["2", "3"]
    got = sorted((r.table_name, r.score) for r in scan_stored(spark, root).collect())
    assert got == [("1", 1), ("2", 2), ("3", 3)]


def test_reimport_replaces_one_table(spark, workdir):
    root = f"{workdir}/store"
    first = raw_rows(spark, [("p:d.1", "scala", "1", "Scala."), ("p:d.2", "scala", "2", "Java.")])
    importer.import_tables(first, VOCAB, root)
    second = raw_rows(spark, [("p:d.2", "scala", "7", "Java. Go.")])
    importer.import_tables(second, VOCAB, root, ["p:d.2"], mode="overwrite")
    got = sorted((r.table_name, r.score, r.keywordList) for r in scan_stored(spark, root).collect())
    assert got == [("1", 1, "scala"), ("2", 7, "java,go")]


def test_report_published_twice_keeps_the_second(spark, workdir):
    a = spark.createDataFrame([(1, "x")], "n int, s string")
    b = spark.createDataFrame([(2, "y"), (3, "z")], "n int, s string")
    publish_report(a, workdir, "view")
    publish_report(b, workdir, "view")
    assert sorted(r.n for r in read_report(spark, workdir, "view").collect()) == [2, 3]


def test_sink_round_trip(spark, workdir):
    rows = [("scala", "a", 1, 2, 0, "scala", "4", "t1"), ("scala", "a", 1, 2, 0, "scala", "4", "t1"), ("go", "b", 3, 4, 1, "go", "", "t2")]
    df = spark.createDataFrame(rows, "subreddit string, author string, createdTimestamp bigint, score bigint, timesGilded bigint, keywordList string, sentiment string, table_name string")
    write_table_dirs(df, f"{workdir}/s", ["t1", "t2"])
    back = sorted(tuple(r) for r in scan_stored(spark, f"{workdir}/s").collect())
    assert back == sorted(rows)


@pytest.mark.parametrize("mode", ["errorifexists", "overwrite"])
def test_any_table_name_reads_back(spark, workdir, mode):
    names = ["a+b", "_x", ".y", "ok", "batch-1", "50% of é", "a b", "a%2Bb", "x=1", "[z]*"]
    df = spark.createDataFrame([("scala", "a", i, 2, 0, "scala", "4", n) for i, n in enumerate(names)], "subreddit string, author string, createdTimestamp bigint, score bigint, timesGilded bigint, keywordList string, sentiment string, table_name string")
    for _ in range(1 + (mode == "overwrite")):
        write_table_dirs(df, f"{workdir}/s", [*names, "none"], mode=mode)
    assert {r.createdTimestamp: r.table_name for r in scan_stored(spark, f"{workdir}/s").collect()} == dict(enumerate(names))
    assert [r.table_name for r in scan_stored(spark, f"{workdir}/s", ["_x", "none"]).collect()] == ["_x"]
    assert sorted(completed_tables(spark, f"{workdir}/s")) == sorted([*names, "none"])


def test_tables_appended_by_a_stream_keep_their_names(spark, workdir):
    names = ["2010", "a+b", "_x", "batch-1", "batch-x", "1batch-2", "50% of é", "a%2Bb", "x=1"]
    df = spark.createDataFrame([("scala", "a", i, 2, 0, "scala", "4", n) for i, n in enumerate(names)], "subreddit string, author string, createdTimestamp bigint, score bigint, timesGilded bigint, keywordList string, sentiment string, table_name string")
    for batch in range(2):
        BatchTableDirs(f"{workdir}/s").write(df, batch)
    back = scan_stored(spark, f"{workdir}/s")
    assert sorted((r.createdTimestamp, r.table_name) for r in back.collect()) == sorted([*enumerate(names)] * 2)
    # a search through the whole path for each row costs more than reading the row
    assert "regexp_extract" not in back._jdf.queryExecution().optimizedPlan().toString()


def test_a_failed_replacement_leaves_the_old_table(spark, workdir):
    root = f"{workdir}/store"
    importer.import_tables(raw_rows(spark, [("p:d.1", "scala", "1", "Scala.")]), VOCAB, root)
    with pytest.raises(Exception):
        importer.import_tables(raw_rows(spark, [("p:d.1", "scala", "bad", "Scala.")]), VOCAB, root, mode="overwrite", strict=True)
    assert [r.score for r in scan_stored(spark, root).collect()] == [1]


def test_json_export_lines(spark):
    # made-up export lines covering quoted and bare numbers, bad fields and broken JSON
    lines = [
        ("f", 1, '{"subreddit": "Scala", "author": "a", "created_utc": "1262304000", "score": 5, "gilded": "0", "body": "I love Scala!"}'),
        ("f", 2, '{"subreddit": "scala", "author": "a", "created_utc": 1262304000, "score": "5", "gilded": 0, "body": "Scala.", "extra": 1}'),
        ("f", 3, '{"subreddit": "scala", "author": "a", "created_utc": 1, "score": "x", "gilded": 0, "body": "Scala."}'),
        ("f", 4, '{"subreddit": "scala", "author": "a", "created_utc": 1, "score": 12.0, "gilded": 0, "body": "Scala."}'),
        ("f", 5, '{"subreddit": 7, "author": "a", "created_utc": 1, "score": 1, "gilded": 0, "body": "Scala."}'),
        ("f", 6, '{"subreddit": "scala", "author": "a", "created_utc": 1, "score": 1, "gilded": 0, "body": null}'),
        ("f", 7, ""),
        ("f", 8, '{"subreddit": "scala", "auth'),
        ("f", 9, '{"subreddit": "sc\\u0061la", "author": "\\u00e9", "created_utc": "-5", "score": 1, "gilded": 0, "body": "Scala."}'),
    ]
    df = spark.createDataFrame(lines, "export_file string, line_no bigint, record string")
    good, bad = importer.parse_export_lines(df, "exports")
    assert sorted(r.line_no for r in bad.collect()) == [7, 8]
    kept = annotate_comments(good, VOCAB).select("subreddit", "author", "created_utc", "score").collect()
    assert sorted(tuple(r) for r in kept) == [
        ("scala", "a", 1262304000, 5),
        ("scala", "a", 1262304000, 5),
        ("scala", "é", -5, 1),
    ]


def test_quoted_and_bare_numbers_read_as_text(spark, workdir):
    path = f"{workdir}/raw.json"
    with open(path, "w") as fh:
        fh.write('{"comment_id": 1, "subreddit": "scala", "score": "5", "created_utc": 5, "gilded": "0"}\n')
        fh.write('{"comment_id": 2, "subreddit": "scala", "score": 5, "created_utc": "5", "gilded": 0}\n')
    from langmood.sources.raw import scan_raw_comments

    got = sorted(tuple(r) for r in scan_raw_comments(spark, path, fmt="json").select("comment_id", "score", "created_utc").collect())
    assert got == [(1, "5", "5"), (2, "5", "5")]


def test_export_lines_hold_exactly_one_object(spark):
    # deliberately corrupted lines, made up for this test
    records = ['{"body": "a"}', ' {"body": "b"} ', '{"body": "c"} garbage', '{"body": "d"}{"body": "e"}', '{"body": "f"},null', "[1]", "", '{"body"']
    records += ['{"body": "g"}]', '{"body": "h"}] garbage', '{"body": "i"} ] [', '{"body": "j"}}', '{"body": "k", "more": [{}]}', '{"body": "l"},"x":1']
    lines = spark.createDataFrame([("f", i, r) for i, r in enumerate(records)], "export_file string, line_no long, record string")
    good, bad = importer.parse_export_lines(lines, "t")
    assert sorted(r.body for r in good.collect()) == ["a", "b", "k"]
    assert sorted(r.line_no for r in bad.collect()) == [2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 13]


def test_terms_too_many_to_inline_are_joined(spark):
    bodies = ["Scala and Java. Java!", "Java, scala", None, "", "nothing here", "Scala and Java. Java!", "node.js c++ C#. scala-java"]
    raw = raw_rows(spark, [("p:d.1", "Scala", str(i), body) for i, body in enumerate(bodies)])
    known = ["scala", "java", "c++", "c#", "node.js"]
    table = spark.range(120_000).selectExpr("concat('name', id) AS term").union(spark.createDataFrame([(t,) for t in [*known, "java", None]], "term string"))
    terms, cohorts = terms_from_table(table.withColumn("cohort", F.when(F.col("term") == "scala", "new")))
    assert cohorts == {"new": ("scala",)}
    few, many = (Vocabulary(terms=t, lexicon=VOCAB.lexicon) for t in (tuple(known), terms))
    rows = lambda df: sorted(map(str, df.collect()))
    assert rows(annotate_comments(raw, many)) == rows(annotate_comments(raw, few)) and annotate_comments(raw, many).count() == 4
    assert rows(filter_has_keyword(raw, few.communities, terms)) == rows(filter_has_keyword(raw, few.communities, known))
    assert rows(import_funnel_counts(raw, many)) == rows(import_funnel_counts(raw, few))
    assert rows(keywords_per_body(raw, terms)) == rows(keywords_per_body(raw, known))
    stored = spark.createDataFrame([("scala", "a", 1, 1, 0, k, "2", "t") for k in ("scala,java", "scala,odd", "java,java", "", None, "odd")], "subreddit string, author string, createdTimestamp bigint, score bigint, timesGilded bigint, keywordList string, sentiment string, table_name string")
    for some in (terms, known):
        found = validate_stored_comments(stored, ["scala"], some)
        assert found.columns == [*stored.columns, "reason"]
        assert sorted((r.keywordList, r.reason) for r in found.collect()) == [("", "empty_keywords"), ("odd", "unknown_keyword"), ("scala,odd", "unknown_keyword")]


def test_duplicates_tell_null_from_value(spark):
    rows = [(1, None, "0"), (1, "0", None), (2, None, None), (2, None, None)]
    raw = spark.createDataFrame(rows, "comment_id long, score string, gilded string").withColumn("ingested_at", F.lit(0))
    assert [tuple(r) for r in duplicate_raw_rows(raw).collect()] == [(2, 0, 2)]


def test_resume_does_not_read_finished_tables(spark, workdir):
    root = f"{workdir}/store"
    importer.import_tables(raw_rows(spark, [("p:d.1", "scala", "1", "Scala.")]), VOCAB, root)
    # the finished table's source now holds a row that would fail a strict import
    later = raw_rows(spark, [("p:d.1", "scala", "bad", "Scala."), ("p:d.2", "java", "2", "Java.")])
    assert importer.import_tables(later, VOCAB, root, mode="resume", strict=True) == ["2"]
    assert sorted((r.table_name, r.score) for r in scan_stored(spark, root).collect()) == [("1", 1), ("2", 2)]


def test_latest_versions_merged_in_any_order(spark, workdir):
    rows = [(1, 10, "a"), (1, 30, "c"), (2, 10, "x"), (1, 20, "b"), (3, 5, None), (2, 40, "y"), (2, 40, "y")]
    schema = "comment_id long, ingested_at long, body string"
    for k, order in enumerate(([0, 1, 2, 3, 4, 5, 6], [5, 1, 4, 0, 6, 3, 2])):
        for batch in (order[:3], order[3:5], order[5:]):
            merged = upsert_latest(spark.createDataFrame([rows[i] for i in batch], schema), f"{workdir}/{k}")
        assert sorted(tuple(r) for r in merged.collect()) == [(1, 30, "c"), (2, 40, "y"), (3, 5, None)]


class ClassFromDigit:
    """Stands in for a fitted model: a sentence's class is the digit in it."""

    def transform(self, sentences):
        return sentences.withColumn("prediction", F.regexp_extract("sentence", "[0-4]", 0).cast("double"))


def test_model_classes_stay_with_their_comments(spark):
    bodies = [f"Scala {i % 5}. Java {(i + 1) % 5}! Go {(i * 2) % 5}." for i in range(40)]
    raw = raw_rows(spark, [("p:d.1", "Scala", str(i), body) for i, body in enumerate(bodies)]).repartition(7)
    got = annotate_comments_with_model(raw, VOCAB, ClassFromDigit())
    assert got.columns == annotate_comments(raw, VOCAB).columns
    assert {r.comment_id: r.sentence_classes for r in got.collect()} == {i: [i % 5, (i + 1) % 5, i * 2 % 5] for i in range(40)}
