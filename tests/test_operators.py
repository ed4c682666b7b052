import datetime as dt
import os
import tempfile

from staylens.functions.labels import decode_room_type
from staylens.operators import relational as rel
from staylens.operators import text
from staylens.plans.session import shell_session_report
from staylens.sources.sql import emit, sql_over_views


def _listings(spark):
    # Made-up listings for the test: id 2 appears in two dumps, x4 is junk.
    rows = [("1", "u1", 1, "2018-03-04", "Austin"), ("2", "u2", 1, "2018-03-01", "Old Boston"),
            ("2", "u2b", 1, "2018-03-04", "Boston"), ("x4", "u4", 1, "2018-03-04", "Dallas")]
    return spark.createDataFrame(rows, "id string, listing_url string, scrape_id bigint, last_scraped string, city string")


def test_lookup_keeps_latest_row_and_optional_default(spark):
    plain = {r.listing_id: r.city for r in rel.build_lookup(_listings(spark), "city").collect()}
    assert plain == {1: "Austin", 2: "Boston"}
    with_default = {r.listing_id: r.city for r in
                    rel.build_lookup(_listings(spark), "city", default={"city": "No city"}).collect()}
    assert with_default == {0: "No city", 1: "Austin", 2: "Boston"}


def test_enrich_with_fallback(spark):
    # Made-up facts for the test: listing 9 is unknown.
    facts = spark.createDataFrame([(1, "a"), (9, "b")], "listing_id bigint, v string")
    lookup = rel.build_lookup(_listings(spark), "city")
    got = {r.listing_id: (r.city, r.found) for r in
           rel.enrich_with_fallback(facts, lookup, {"city": "no city"}).collect()}
    assert got == {1: ("Austin", True), 9: ("no city", False)}


def test_counts_and_preview(spark):
    # Made-up calendar flags for the test.
    df = spark.createDataFrame([(1, "t"), (1, "f"), (2, "f"), (2, "f"), (3, None)], "listing_id bigint, available string")
    assert sorted(map(tuple, rel.count_by(df, "available").collect()), key=repr) == \
        sorted([("t", 1), ("f", 3), (None, 1)], key=repr)
    assert rel.count_distinct_keys(df.where("available = 'f'"), "listing_id").first().n == 2
    top = rel.preview(rel.count_by(df, "listing_id"), 2, [rel.F.desc("n"), "listing_id"]).collect()
    assert [(r.listing_id, r.n) for r in top] == [(1, 2), (2, 2)]
    got = df.groupBy("listing_id").agg(rel.conditional_count(rel.F.col("available") == "f").alias("n"))
    assert {r.listing_id: r.n for r in got.collect()} == {1: 1, 2: 2, 3: None}


def test_text_operators(spark):
    # Made-up review comments for the test.
    df = spark.createDataFrame([(1, 'Great "view", great host!'), (1, None), (2, "  nice  nice ")],
                               "listing_id bigint, comments string")
    words = text.remove_stop_words(text.normalize_words(df))
    counts = {(r.listing_id, r.word): r.n for r in text.word_counts_by_key(words).collect()}
    assert counts == {(1, "great"): 2, (1, "view,"): 1, (1, "host!"): 1, (2, "nice"): 2}
    stripped = [r.comments for r in text.strip_punctuation(df).orderBy("listing_id").collect()]
    assert 'Great "view" great host' in stripped
    tokens = {r.comments: r.tokens for r in text.token_count(df).collect()}
    assert tokens['Great "view", great host!'] == 4 and tokens["  nice  nice "] == 6 and tokens[None] is None
    kept = [r.words for r in text.ml_filter_tokens(df).orderBy("listing_id").collect()]
    assert kept[0] == ["great", '"view",', "great", "host!"]


def test_room_type_labels(spark):
    df = spark.createDataFrame([(0,), (1,), (2,), (3,), (4,), (None,)], "code int")
    got = [r.label for r in df.select(decode_room_type("code").alias("label")).collect()]
    assert got == [None, "Entire home", "Private room", "Shared room", None, None]


def test_sql_over_views_and_emit(spark):
    # Made-up calendar flags for the test.
    df = spark.createDataFrame([(1, "t"), (2, "f")], "listing_id bigint, available string")
    got = sql_over_views(spark, {"calendar": df}, "SELECT count(*) AS n FROM calendar WHERE available = 'f'")
    assert got.first().n == 1
    out = os.path.join(tempfile.mkdtemp(prefix="emit-"), "t")
    emit(df, "parquet", out)
    assert spark.read.parquet(out).count() == 2
    src = os.path.join(tempfile.mkdtemp(prefix="emit-"), "src")
    df.write.parquet(src)
    q = emit(spark.readStream.schema(df.schema).parquet(src), "memory", "emitted")
    q.awaitTermination()
    assert spark.sql("SELECT count(*) AS n FROM emitted").first().n == 2


def test_shell_session_report_times_every_step(spark, sf001):
    report = {r.step: r.rows for r in shell_session_report(spark, sf001).collect()}
    assert list(report) == ["preview_listings", "word_frequency_top20", "booked_listing_count", "booked_nights"]
    assert report["booked_listing_count"] == 1 and report["word_frequency_top20"] == 20


def test_timestamps_are_utc(spark):
    row = spark.createDataFrame([(dt.datetime(2018, 3, 4, 0, 0, 15),)], "t timestamp") \
        .selectExpr("window(t, '15 seconds').start AS s").first()
    assert row.s == dt.datetime(2018, 3, 4, 0, 0, 15)


def test_row_level_cleaning_operators(spark):
    from decimal import Decimal

    from pyspark.sql import functions as F

    from staylens.operators import cleaning

    # Made-up calendar and listing values for the test.
    nights = spark.createDataFrame([(1, "t", "$1,250.00"), (2, "f", "n/a"), (3, "T", None), (4, None, "12")],
                                   "listing_id bigint, available string, price string")
    assert [r.listing_id for r in cleaning.filter_availability(nights, "t").collect()] == [1]
    assert [r.listing_id for r in cleaning.filter_availability(nights, "f").collect()] == [2]
    assert sorted(r.listing_id for r in cleaning.drop_missing(nights, "available").collect()) == [1, 2, 3]
    assert [r.listing_id for r in cleaning.filter_contains(nights, "price", ",").collect()] == [1]
    money = {r.listing_id: r.price for r in cleaning.clean_money(nights, ["price"]).collect()}
    assert money == {1: Decimal("1250.00"), 2: None, 3: None, 4: Decimal("12.00")}
    coerced = cleaning.coerce_types(spark.createDataFrame([("7",), ("x",)], "id string"), {"id": "bigint"})
    assert [r.id for r in coerced.collect()] == [7, None]
    projected = cleaning.project(nights, {"lid": "listing_id", "open": F.col("available") == "t"})
    assert projected.columns == ["lid", "open"]


def test_semi_join_and_rank_columns(spark):
    from staylens.functions.words import without_stop_words

    # Made-up listing references for the test: 5 is unknown.
    facts = spark.createDataFrame([(1,), (1,), (5,)], "listing_id bigint")
    known = rel.listing_dim(_listings(spark))
    assert sorted(r.listing_id for r in rel.keep_known_listings(facts, known).collect()) == [1, 1]
    ranked = spark.createDataFrame([(1, 1, "a"), (1, 2, "b"), (2, 1, "c")], "k bigint, rank int, word string")
    wide = {r.k: (r.w1, r.w2, r.w3) for r in rel.ranks_to_columns(ranked, "k", "word", 3).collect()}
    assert wide == {1: ("a", "b", "NA"), 2: ("c", "NA", "NA")}
    arr = spark.createDataFrame([(["the", "view", "the", "view"],)], "w array<string>")
    assert arr.select(without_stop_words(rel.F.col("w")).alias("w")).first().w == ["view", "view"]


def test_declared_layouts_match_the_files(spark):
    from staylens.sources.tables import DECLARED, read_table

    for folder in ("sf0.001", "sf0.01", "sf0.1", "odd"):
        root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
        for name in DECLARED:
            assert read_table(spark, root, name).schema == read_table(spark, root, name, declared=False).schema


def test_merge_tables_aligns_by_name_and_skips_empty_files(spark):
    from staylens.sources.merge import merge_tables

    folder = tempfile.mkdtemp(prefix="dumps-")
    # Made-up city dumps for the test: reordered columns, a missing column, an empty file.
    files = {"a.csv": "id,city,price\n1,Austin,$5\n", "b.csv": "city,id\nBoston,2\nBoston,2\n",
             "c.csv": "", "d.csv": "id,city,price,note\n3,\"Dal,las\",$7,\"x\"\"y\"\n"}
    for name, text in files.items():
        with open(os.path.join(folder, name), "w") as fh:
            fh.write(text)
    merged = merge_tables(spark, [os.path.join(folder, n) for n in sorted(files)])
    assert merged.columns == ["id", "city", "price", "note"]
    assert sorted(map(tuple, merged.collect()), key=repr) == sorted(
        [("1", "Austin", "$5", None), ("2", "Boston", None, None), ("2", "Boston", None, None),
         ("3", "Dal,las", "$7", 'x"y')], key=repr)


def test_typed_csv_without_quoting_or_header(spark):
    from staylens.sources.csv import scan_csv_typed

    folder = tempfile.mkdtemp(prefix="csv-")
    # Made-up review lines for the test.  Without quoting a comma always splits,
    # so the first line has seven fields and is rejected; a quote mark is kept as text.
    with open(os.path.join(folder, "r.csv"), "w") as fh:
        fh.write('1,10,2018-01-01,5,Ann,"great, clean\n3,11,2018-01-03,7,Cy,"nice\n2,x,2018-01-02,6,Bo,ok\n')
    rows, rejects = scan_csv_typed(spark, folder, "listing_id bigint, id bigint, date string, reviewer_id bigint, "
                                   "reviewer_name string, comments string", ["listing_id", "id"],
                                   header=False, quote=None)
    assert [tuple(r) for r in rows.collect()] == [(3, 11, "2018-01-03", 7, "Cy", '"nice')]
    assert rejects.count() == 2


def test_city_dumps_for_named_cities(spark):
    import gzip

    from staylens.sources.csv import scan_city_dumps

    root = tempfile.mkdtemp(prefix="dumps-")
    # Made-up calendar dumps for the test.
    for city, lid in (("austin", 1), ("boston", 2)):
        os.makedirs(os.path.join(root, city))
        with gzip.open(os.path.join(root, city, "calendar.csv.gz"), "wt") as fh:
            fh.write(f"listing_id,date,available,price\n{lid},2018-03-01,t,\"$1,000.00\"\n")
    rows, _ = scan_city_dumps(spark, root, "calendar", "listing_id bigint, date string, available string, price string",
                              ["listing_id"], cities=["boston"])
    assert [tuple(r) for r in rows.collect()] == [(2, "2018-03-01", "t", "$1,000.00", "boston")]


def test_typed_csv_counts_agree_with_rows(spark):
    from staylens.sources.csv import scan_csv_typed

    folder = tempfile.mkdtemp(prefix="csv-")
    # Made-up lines for the test: one too short, one too long, one good.
    with open(os.path.join(folder, "r.csv"), "w") as fh:
        fh.write("listing_id,id,date\n1,2\n3,4,2018-01-01,extra\n5,6,2018-01-02\n")
    rows, rejects = scan_csv_typed(spark, folder, "listing_id bigint, id bigint, date string", ["listing_id", "id"])
    assert rows.count() == len(rows.collect()) == 1
    assert rejects.count() == len(rejects.collect()) == 2


def test_land_city_dumps_rerun_replaces(spark):
    import gzip

    from staylens.sources.csv import land_city_dumps

    root = tempfile.mkdtemp(prefix="dumps-")
    out = tempfile.mkdtemp(prefix="landed-")
    # Made-up review dumps for the test; one record spans two lines, one id is not a number.
    for city, text in (("austin", '1,10,2018-01-01,5,Ann,"great, ""quiet""\nflat"\n'),
                       ("boston", "2,11,2018-01-02,6,Bo,ok\n2,x,2018-01-03,7,Cy,bad id\n")):
        os.makedirs(os.path.join(root, city))
        with gzip.open(os.path.join(root, city, "reviews.csv.gz"), "wt") as fh:
            fh.write("listing_id,id,date,reviewer_id,reviewer_name,comments\n" + text)
    schema = "listing_id bigint, id bigint, date string, reviewer_id bigint, reviewer_name string, comments string"
    for _ in range(2):
        landed = land_city_dumps(spark, root, "reviews", schema, ["listing_id", "id"],
                                 os.path.join(out, "t"), os.path.join(out, "q"))
    rows = sorted(map(tuple, landed.collect()))
    assert rows == [(1, 10, "2018-01-01", 5, "Ann", 'great, "quiet"\nflat', "austin"),
                    (2, 11, "2018-01-02", 6, "Bo", "ok", "boston")]
    assert spark.read.parquet(os.path.join(out, "q")).count() == 1


def test_command_line_runner(spark, sf001, capsys):
    from staylens.__main__ import main

    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "result")
    main(["calendar.booked_listing_count", sf001, "--out", out])
    assert spark.read.parquet(out).first().n > 0
