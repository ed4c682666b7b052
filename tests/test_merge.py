"""Dumps with different headers merged by column name."""

import gzip

from staylens.sources.merge import filled_columns, merge_folder, merge_tables


def write(folder, city, kind, text):
    (folder / city).mkdir(parents=True, exist_ok=True)
    (folder / city / f"{kind}.csv.gz").write_bytes(gzip.compress(text.encode()))


def test_folder_becomes_one_table_per_kind(spark, tmp_path):
    # Made-up dumps for the test: other column orders, a missing column, quoted line breaks, repeats, odd names.
    dumps, out = tmp_path / "dumps", str(tmp_path / "merged")
    write(dumps, "austin", "listings", 'id,name,price\n1,"Loft, ""big""\nid,name,price",$5\n2, blanks ,\n')
    write(dumps, "boston", "listings", '\r\n"note, long",price,id\r\n"a\r\nb",$7,3\r\nx,$7,3\r\n')
    write(dumps, "chicago", "listings", "")
    write(dumps, "dallas", "listings", "name,id\n")
    write(dumps, "eugene", "listings", "id,id,name.x\n4,5\n")
    write(dumps, "austin", "reviews", "id\n007\n1.0\n")
    for _ in range(2):
        tables = merge_folder(spark, str(dumps), ["listings", "reviews"], out)
        assert tables["listings"].columns == ["id", "name", "price", "note, long", "name.x"]
        assert sorted(map(tuple, tables["listings"].collect()), key=str) == sorted([
            ("1", 'Loft, "big"\nid,name,price', "$5", None, None), ("2", " blanks ", None, None, None),
            ("3", None, "$7", "a\nb", None), ("3", None, "$7", "x", None), ("4", None, None, None, None)], key=str)
        assert sorted(r.id for r in tables["reviews"].collect()) == ["007", "1.0"]
    counts = {(r.kind, r.column_name): (r.rows, r.filled) for r in filled_columns(tables).collect()}
    assert counts == {("listings", "id"): (5, 5), ("listings", "name"): (5, 2), ("listings", "price"): (5, 3),
                      ("listings", "note, long"): (5, 2), ("listings", "name.x"): (5, 0), ("reviews", "id"): (2, 2)}


def test_records_are_not_sent_to_every_executor(spark, tmp_path):
    # Made-up dumps for the test: many records that compress to almost nothing.
    write(tmp_path, "austin", "calendar", "listing_id,date\n" + "1,2018-01-01\n" * 20000)
    write(tmp_path, "boston", "calendar", "date,listing_id\n" + "2018-01-01,2\n" * 20000)
    merged = merge_tables(spark, f"{tmp_path}/*/calendar.csv.gz")
    joins = [line for line in merged._jdf.queryExecution().executedPlan().toString().splitlines() if "Join" in line]
    assert "BroadcastHashJoin" in joins[0] and "BuildRight" in joins[0]  # the outer join has the records on its left
    assert {(r.listing_id, r.date): r["count"] for r in merged.groupBy("listing_id", "date").count().collect()} == {
        ("1", "2018-01-01"): 20000, ("2", "2018-01-01"): 20000}
