"""The three line parsers on made-up odd lines, against tests/brute.py."""

import pytest

from linkrank.plans import url_profiles
from linkrank.sources import edge_lines, state_lines, url_lines

from brute import parse_colon, parse_state, parse_url

# Made-up lines: separators at the edges, extra colons, blanks, CR, tabs,
# no-break spaces, a missing line.
COLON_LINES = ["a:b", "a:b", "a:", ":b", "", "no sep", "x:y:z", " a : b ", "a:b\r", "é:è", None, "::", "1:1"]
URL_LINES = [
    "http://a/ http://b/",
    "http://a/\thttp://c/ extra more",
    " http://a/ http://b/",
    "",
    "only-one",
    "only-one   ",
    "a b c",
    None,
    "u v\r",
    "p\x0bq",
]
STATE_LINES = [
    "a\t1.0:b,c",
    "b\t0.9150001:",
    "c\t1.0E7:a,,a",
    "d\t1:a",
    "d\t2:b",
    "no tab",
    "\t1.0:a",
    "e\tx:a",
    "f\t1.0",
    "g\tNaN:a",
    "h\t1e400:a",
    "i\t 1.0:a",
    None,
]


def _df(spark, lines):
    return spark.createDataFrame([("f.txt", line) for line in lines], "file string, line string")


def test_colon_lines(spark):
    parsed = edge_lines.parse_edge_lines(_df(spark, COLON_LINES))
    got = sorted((r.src, r.dst) for r in parsed.rows.collect())
    assert got == sorted(e for e in (parse_colon(line) for line in COLON_LINES) if e)
    reasons = sorted((r.line or "", r.reason) for r in parsed.quarantine.collect())
    assert reasons == sorted(
        [("a:", "empty_target"), (":b", "empty_source"), ("", "no_separator"), ("no sep", "no_separator"),
         ("", "no_separator"), ("::", "empty_source")]
    )


def test_url_lines(spark):
    parsed = url_lines.parse_url_lines(_df(spark, URL_LINES))
    got = sorted((r.src, r.dst) for r in parsed.rows.collect())
    assert got == sorted(e for e in (parse_url(line) for line in URL_LINES) if e)
    assert sorted(r.reason for r in parsed.quarantine.collect()) == sorted(
        ["leading_whitespace", "empty", "one_token", "one_token", "empty"]
    )


def test_state_lines(spark):
    parsed = state_lines.parse_state_lines(_df(spark, STATE_LINES))
    accepted, rejected = parse_state([line for line in STATE_LINES if line is not None])
    got = {r.id: (r.rank, list(r.neighbors)) for r in parsed.rows.collect()}
    assert got == accepted
    quarantine = sorted((r.line or "", r.reason) for r in parsed.quarantine.collect())
    assert quarantine == sorted(rejected + [("", "no_tab")])


def test_malformed_policy(spark, scratch):
    path = f"{scratch}/lines"
    spark.createDataFrame([(line,) for line in ["a:b", "bad"]], "value string").write.text(path)
    assert [(r.src, r.dst) for r in edge_lines.read_edges_delimited(spark, path, on_malformed="drop").collect()] == [
        ("a", "b")
    ]
    with pytest.raises(Exception, match="malformed edge line"):
        edge_lines.read_edges_delimited(spark, path).collect()


def test_url_text_files(spark, scratch):
    """Edges and the rank report from text files on disk, with two malformed lines."""
    with open(f"{scratch}/links.txt", "w") as f:
        f.write("a b\na b\nb\ta  more\n a c\nalone\nb c\n")
    got = url_lines.read_edges_whitespace(spark, f"{scratch}/links.txt", on_malformed="drop").collect()
    assert sorted(map(tuple, got)) == [("a", "b"), ("a", "b"), ("b", "a"), ("b", "c")]
    with pytest.raises(Exception, match="malformed edge line"):
        url_lines.read_edges_whitespace(spark, f"{scratch}/links.txt").collect()
    result = url_profiles.url_rank_report_files(spark, f"{scratch}/links.txt", f"{scratch}/report", f"{scratch}/bad", steps=1)
    assert result.malformed_lines == 2
    # Repeated links count once: a sends all its rank to b, and b half of its own to a and to c.
    assert {r.id: r.rank for r in result.report.collect()} == pytest.approx({"a": 0.575, "b": 1.0, "c": 0.575})
    written = sorted(r.value for r in spark.read.text(f"{scratch}/report").collect())
    assert [line.split(" has rank: ")[0] for line in written] == ["a", "b", "c"]
