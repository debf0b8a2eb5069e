"""Product jobs: review checks and averages against SQL, metadata decoding and
search against a plain-Python reading of the same lines, CSV round trips."""

from __future__ import annotations

import ast
import csv
import io
import json
import os

import pytest

from tallybook.functions.literals import decode_record
from tallybook.plans import products as PP
from tallybook.sources import csv_io
from tallybook.sources.product_meta import product_titles
from tallybook.sources.reviews import check_reviews
from tests.conftest import assert_same_rows, normalise


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_review_checks_match_sql(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    assert_same_rows(PP.review_quarantine(spark, tables), tables, PP.REVIEW_QUARANTINE_SQL)
    assert_same_rows(PP.product_average_rating_job(spark, tables), tables, PP.AVERAGE_RATING_SQL)


def test_review_reasons_on_made_up_lines(spark):
    lines = [(1, '{"asin": "0000012345", "overall": 5}'), (2, '{"asin": "0000012345", "overall": 1.0}'),
             (3, '{"asin": "x", "overall": "4.0"}'), (4, '{"overall": 3.0}'), (5, '{"asin": 7, "overall": 3.0}'),
             (6, '{"asin": "y"}'), (7, '{"asin": "y", "overall": null}'), (8, '{"asin": "z", "overa'),
             (9, ''), (10, '[1, 2]')]
    df = check_reviews(spark.createDataFrame(lines, "line_id long, line string"))
    got = {r.line_id: r.reason for r in df.collect()}
    assert got == {1: None, 2: None, 3: "bad_rating", 4: "no_asin", 5: "no_asin", 6: "no_rating",
                   7: "no_rating", 8: "not_json", 9: "not_json", 10: "not_json"}


def test_average_counts_every_line(spark):
    lines = [(i, json.dumps({"asin": "0000000001", "overall": v})) for i, v in enumerate([4, 4.5, 2, 3.5])]
    df = PP.P.average_rating(check_reviews(spark.createDataFrame(lines, "line_id long, line string"))
                             .where("reason IS NULL"))
    assert [(r.asin, r.rating) for r in df.collect()] == [("0000000001", 3.5)]


def _python_titles(rows):
    out = []
    for line_id, line in rows:
        rec = decode_record(line)
        if rec is None:
            continue
        asin, title = rec.get("asin"), rec.get("title")
        if isinstance(asin, str) and isinstance(title, str) and asin and title:
            out.append((line_id, asin, title))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_metadata_decoding_matches_python(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    raw = spark.read.parquet(f"{tables}/product_lines.parquet")
    expected = _python_titles([(r.line_id, r.line) for r in raw.collect()])
    got = [tuple(r) for r in PP.product_titles_query(spark, tables).collect()]
    assert normalise(got) == normalise(expected)
    rejects = {r.line_id for r in PP.product_meta_rejects(spark, tables).collect()}
    assert rejects == {r.line_id for r in raw.collect() if decode_record(r.line) is None}


def test_python_literal_forms(spark):
    # Made-up metadata lines covering the literal forms the decoder accepts.
    lines = [(1, "{'asin': u'B01', 'title': u'caf\\xe9 ===  Deluxe'}"),
             (2, "{'asin': 'B02', 'title': None, 'isPrime': True}"),
             (3, '{"asin": "B03", "title": "Json &amp; \\"quoted\\"", "price": null}'),
             (4, "{'asin': 'B04', 'title': ''}"),
             (5, "{'asin': 'B05', 'title': '   '}"),
             (6, "{'asin': 'B06', 'title': 'cut off"),
             (7, "{'asin': 'B07', 'title': 12}")]
    df = product_titles(spark.createDataFrame(lines, "line_id long, line string"))
    got = sorted((r.line_id, r.asin, r.title) for r in df.collect())
    assert got == [(1, "B01", "café ===  Deluxe"), (3, "B03", 'Json &amp; "quoted"'), (5, "B05", "   ")]
    assert ast.literal_eval(lines[0][1])["title"] == got[0][2]


def _brute_titled(spark, tables):
    reviews = spark.read.parquet(f"{tables}/review_lines.parquet").collect()
    sums = {}
    for r in reviews:
        try:
            obj = json.loads(r.line)
        except ValueError:
            continue
        if not isinstance(obj, dict) or not isinstance(obj.get("asin"), str):
            continue
        v = obj.get("overall")
        if isinstance(v, bool) or not isinstance(v, (int, float)):
            continue
        s, n = sums.get(obj["asin"], (0.0, 0))
        sums[obj["asin"]] = (s + v, n + 1)
    meta = spark.read.parquet(f"{tables}/product_lines.parquet").collect()
    rows = []
    for _, asin, title in _python_titles([(m.line_id, m.line) for m in meta]):
        if asin in sums:
            s, n = sums[asin]
            rows.append((asin, title, s / n))
    return rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_search_matches_brute_force(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    titled = _brute_titled(spark, tables)
    got = [tuple(r) for r in PP.product_rating_search_job(spark, tables, word="case").collect()]
    assert normalise(got) == normalise([t for t in titled if "case" in t[1].lower()])
    first = [tuple(r) for r in PP.title_search_first_segment(spark, tables, word="case").collect()]
    assert normalise(first) == normalise([t for t in titled if "case" in t[1].split(",")[0].lower()])
    unique = [tuple(r) for r in PP.unique_titled_ratings(spark, tables).collect()]
    best = {}
    for asin, title, rating in titled:
        if asin not in best or title.encode("utf-8") < best[asin][0].encode("utf-8"):
            best[asin] = (title, rating)
    assert normalise(unique) == normalise([(a, t, r) for a, (t, r) in best.items()])


def test_csv_lines_read_back_exactly(spark, small_dir):
    rows = PP.titled_rating_csv_lines(spark, small_dir).collect()
    assert rows
    for r in rows:
        parsed = next(csv.reader(io.StringIO(r.line)))
        assert parsed[0] == r.asin and parsed[1] == r.title and float(parsed[2]) == r.rating


def test_csv_round_trip_with_awkward_titles(spark, scratch):
    # Made-up titles with commas, quotes, padding and a line break.
    data = [("0000000001", 'Case, "Pro" edition', 4.25), ("0000000002", "  padded  ", 1.0 / 3),
            ("0000000003", "two\nlines", 2.0), ("0000000004", "\r", 3.5), ("0000000005", "a\r\nb", 1.0),
            ("", "empty asin", 2.5), (" 0000000006 ", "null", 4.0)]
    df = spark.createDataFrame(data, PP.NAMED_RATING_SCHEMA)
    csv_io.write_csv(df, f"{scratch}/out", single_file=True)
    back = csv_io.read_headerless_csv(spark, f"{scratch}/out", PP.NAMED_RATING_SCHEMA)
    assert sorted(tuple(r) for r in back.collect()) == sorted(data)
    assert len([f for f in os.listdir(f"{scratch}/out") if f.endswith(".csv")]) == 1


def test_title_search_job_keeps_lines(spark, small_dir):
    out = PP.title_search_job(spark, small_dir, word="case")
    rows = out.collect()
    for r in rows:
        assert "case" in r.title.lower()
        assert next(csv.reader(io.StringIO(r.line)))[1] == r.title
    expected = [t for t in _brute_titled(spark, small_dir) if "case" in t[1].lower()]
    assert normalise([(r.asin, r.title, r.rating) for r in rows]) == normalise(expected)


def test_strict_run_stops_on_invalid_lines(spark, small_dir, scratch):
    with pytest.raises(PP.InvalidReviewLines):
        PP.product_average_rating_job(spark, small_dir, out_dir=scratch, strict=True)
    assert os.path.isdir(f"{scratch}/review_rejects")


def test_unique_search_keeps_one_title_per_product(spark, small_dir):
    rows = PP.product_rating_search_job(spark, small_dir, unique=True).collect()
    assert len({r.asin for r in rows}) == len(rows)
    every = PP.product_rating_search_job(spark, small_dir).collect()
    assert {r.asin for r in rows} == {r.asin for r in every}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_titled_rating_job_matches_brute_force(spark, data_root, folder, scratch):
    tables = os.path.join(data_root, folder)
    got = [tuple(r) for r in PP.titled_rating_job(spark, tables, out_dir=scratch).collect()]
    assert normalise(got) == normalise(_brute_titled(spark, tables))
    rejects = spark.read.parquet(f"{scratch}/meta_rejects")
    assert rejects.count() == PP.product_meta_rejects(spark, tables).count()


def test_json_lines_must_be_one_object(spark):
    # Made-up faulty lines: text after the object, two objects, a repeated key.
    lines = [(1, '{"asin": "a", "overall": 1.0} junk'), (2, '{"asin": "a", "overall": 1.0}{"b": 1}'),
             (3, '{"asin": "a", "overall": 1.0}, {"b": 1}'), (4, '{"asin": "a", "overall": 1.0, "overall": 2.0}')]
    rows = check_reviews(spark.createDataFrame(lines, "line_id long, line string")).collect()
    assert {r.line_id: (r.reason, r.overall) for r in rows} == {
        1: ("not_json", None), 2: ("not_json", None), 3: ("not_json", None), 4: (None, 2.0)}


def test_json_metadata_with_escapes(spark):
    from tallybook.functions.literals import record_fields
    # Made-up records: an escaped emoji, half of one, and an escaped slash.
    lines = [(r'{"asin": "1", "title": "\ud83d\ude00 case"}',), (r'{"asin": "2", "title": "\ud83d case"}',),
             (r'{"asin": "3", "title": "USB\/HDMI"}',), (r"{'asin': '4', 'title': u'caf\xe9'}",)]
    found = spark.createDataFrame(lines, "line string").select(record_fields("line").alias("r")).select("r.*")
    assert {r.asin: r.title for r in found.collect()} == {
        "1": "\U0001F600 case", "2": "� case", "3": "USB/HDMI", "4": "café"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_category_ratings_match_a_plain_reading(spark, data_root, folder, scratch):
    tables = os.path.join(data_root, folder)
    named: dict[str, set[str]] = {}
    for (line,) in spark.read.parquet(f"{tables}/product_lines.parquet").select("line").collect():
        record = decode_record(line)
        if record and isinstance(record.get("asin"), str):
            for path in record.get("categories") or []:
                for name in path:
                    named.setdefault(name, set()).add(record["asin"])
    reviews: dict[str, list[float]] = {}
    checked = check_reviews(spark.read.parquet(f"{tables}/review_lines.parquet"))
    for r in checked.where("reason is null").collect():
        reviews.setdefault(r.asin, []).append(r.overall)
    expected = []
    for name, asins in named.items():
        stars = [x for asin in asins for x in reviews.get(asin, [])]
        if stars:
            expected.append((name, len(asins & reviews.keys()), len(stars), sum(stars) / len(stars)))
    found = PP.category_rating_job(spark, tables, out_dir=scratch)
    assert expected and normalise(found.collect()) == normalise(expected)
    assert spark.read.parquet(f"{scratch}/meta_rejects").count() == PP.product_meta_rejects(spark, tables).count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_better_alternatives_match_a_plain_reading(spark, data_root, folder, scratch):
    tables = os.path.join(data_root, folder)
    bought: dict[str, set[str]] = {}
    titles: dict[str, list[str]] = {}
    for (line,) in spark.read.parquet(f"{tables}/product_lines.parquet").select("line").collect():
        record = decode_record(line)
        if record and isinstance(record.get("asin"), str):
            others = (record.get("related") or {}).get("also_bought") or []
            bought.setdefault(record["asin"], set()).update(o for o in others if isinstance(o, str))
            if isinstance(record.get("title"), str) and record["title"]:
                titles.setdefault(record["asin"], []).append(record["title"])
    reviews: dict[str, list[float]] = {}
    for r in check_reviews(spark.read.parquet(f"{tables}/review_lines.parquet")).where("reason is null").collect():
        reviews.setdefault(r.asin, []).append(r.overall)
    mean = {asin: sum(stars) / len(stars) for asin, stars in reviews.items()}
    expected = [(asin, mean[asin], other, min(titles.get(other, []), default=None), mean[other], len(reviews[other]))
                for asin, others in bought.items() if asin in mean
                for other in others if other != asin and mean.get(other, 0) > mean[asin] + 1e-9]
    found = PP.better_alternatives_job(spark, tables, out_dir=scratch)
    assert expected and normalise(found.collect()) == normalise(expected)
    assert spark.read.parquet(f"{scratch}/meta_rejects").count() == PP.product_meta_rejects(spark, tables).count()
