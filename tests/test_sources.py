import csv
import io

from keelson.operators.graph import in_neighbor_lists
from keelson.sources.catalog import read_catalog_lines
from keelson.sources.keyvalue import read_key_value, write_key_value
from keelson.sources.pages import page_links
from keelson.sources.samples import read_samples_csv


def test_key_value_round_trip_keeps_non_ascii(spark, scratch):
    # Made-up node ids, including non-ASCII text and a quote, for the round trip.
    edges = spark.createDataFrame([("1", "2"), ("3", "2"), ("2", "007"), ("é\"x", "ü")], "src string, dst string")
    lists = in_neighbor_lists(edges)
    path = f"{scratch}/kv"
    write_key_value(lists, "node", "sources", path)
    text = sorted(r.value for r in spark.read.text(path).collect())
    assert '"2"\t["1","3"]' in text and '"007"\t["2"]' in text
    back = {r.node: r.sources for r in read_key_value(spark, path, "string", "array<string>", "node", "sources").collect()}
    assert back == {r.node: r.sources for r in lists.collect()}


def test_catalog_records_write_back_to_their_lines(spark):
    records = [(1, "Plain (1999)", "Drama"), (2, 'Quote "x", and comma', "A|B"), (3, "", "C"), (4, " spaced ", "D")]
    buf = io.StringIO()
    w = csv.writer(buf, lineterminator="\n")
    for r in records:
        w.writerow(r)
    rows = buf.getvalue().splitlines()
    df = spark.createDataFrame(list(enumerate(rows)), "line_id bigint, line string")
    parsed = read_catalog_lines(df).orderBy("line_id").collect()
    assert [(r.movie_id, r.title, r.genres) for r in parsed] == records


def test_sample_csv_reads_empty_species_as_null(spark, scratch):
    path = f"{scratch}/samples.csv"
    with open(path, "w") as f:
        f.write("Id,SepalLengthCm,SepalWidthCm,PetalLengthCm,PetalWidthCm,Species\n1,5.1,3.5,1.4,0.2,Iris-a\n2,4.9,3.0,1.4,0.2,\n3,1e-4,3,1,0.5,\"x, y\"\n")
    rows = read_samples_csv(spark, path).orderBy("sample_id").collect()
    assert [r.species for r in rows] == ["Iris-a", None, "x, y"]
    assert rows[2].sepal_length_cm == 1e-4


def test_page_links_take_href_values_verbatim(spark):
    # Made-up page markup for the test.
    html = '<a HREF="/x?a=1&amp;b">x</a> <a href="/x?a=1&amp;b"></a><link href=""/><a href=/bare>'
    pages = spark.createDataFrame([("http://p", html), ("http://q", None)], "url string, html string")
    assert sorted(r.dst for r in page_links(pages).collect()) == ["", "/x?a=1&amp;b", "/x?a=1&amp;b"]
