from hypothesis import given, settings
from hypothesis import strategies as st

from keelson.functions.text import DELETED_ASCII_PUNCTUATION, DELETED_MARKS, keyword_tokens, strip_punctuation
from keelson.operators import keywords as kw
from keelson.sources.catalog import read_catalog_lines, split_catalog_lines

CATALOG = [
    "movieId,title,genres",
    "1,Night Train (1999),Action|Drama",
    '2,"Train, The (1964)",Action',
    '3,"Dog\'s Night, A (2001)",Drama\r',
    "4,Le Train de Nuit (1959),Drama",
    "5,Iron-Night Night (2010),Action",
    "6,2001 (1968),Sci-Fi",
    '7,"The ""Last"", Train (2015)",(no genres listed)',
    "",
    "junk line",
]


def lines(spark, rows):
    return spark.createDataFrame([(i, r) for i, r in enumerate(rows)], "line_id bigint, line string")


def test_strip_keeps_letters_backslash_and_spaces(spark):
    df = spark.createDataFrame([("Iron-Night",), ("Dog's",), ("a\\b 12 “x”…★",), (None,), ("",)], "t string")
    got = [r.c for r in df.select(strip_punctuation("t").alias("c")).collect()]
    assert got == ["IronNight", "Dogs", "a\\b  x", None, ""]


def test_every_listed_mark_is_deleted(spark):
    text = DELETED_ASCII_PUNCTUATION + DELETED_MARKS + "0123456789"
    df = spark.createDataFrame([(text + "ok",)], "t string")
    assert df.select(strip_punctuation("t").alias("c")).first().c == "ok"


def test_tokenize_splits_on_unicode_spaces_and_lowercases(spark):
    df = spark.createDataFrame([("Big City　NIGHT  ΟΔΟΣ\tx",)], "t string")
    assert df.select(keyword_tokens("t").alias("k")).first().k == ["big", "city", "night", "οδος", "x"]


@settings(max_examples=30, deadline=None)
@given(st.text(alphabet=st.sampled_from(list("aBc Ä1-' 　…σΣ")), max_size=30))
def test_tokens_match_python_rules(spark, text):
    expected = [t for t in "".join(c for c in text if c not in DELETED_ASCII_PUNCTUATION + DELETED_MARKS + "0123456789").lower().split() if t]
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(keyword_tokens("t").alias("k")).first().k == expected


def test_catalog_lines_parse_quotes_and_skip_non_records(spark):
    records = read_catalog_lines(lines(spark, CATALOG)).orderBy("movie_id").collect()
    assert [r.title for r in records][:3] == ["Night Train (1999)", "Train, The (1964)", "Dog's Night, A (2001)"]
    assert records[6].title == 'The "Last", Train (2015)'
    assert records[2].genres == "Drama"
    _, quarantine = split_catalog_lines(lines(spark, CATALOG))
    assert [r.line for r in quarantine.collect()] == ["junk line"]


def test_top_keywords_per_genre(spark, stop_words):
    records = read_catalog_lines(lines(spark, CATALOG))
    top = kw.top_keywords(records, "title", "genres", stop_words, 10, category_out="genre", with_counts=True)
    got = {}
    for r in top.orderBy("genre", "rank").collect():
        got.setdefault(r.genre, []).append((r.word, r.n))
    assert got["Action"] == [("night", 2), ("train", 2), ("ironnight", 1)]
    assert got["Drama"] == [("night", 2), ("train", 2), ("dogs", 1), ("nuit", 1)]
    assert got["(no genres listed)"] == [("last", 1), ("train", 1)]
    assert "Sci-Fi" not in got


def test_repeated_words_and_genres_count_each_time(spark, stop_words):
    df = spark.createDataFrame([("Night Night", "X|X|"), ("Day", "X")], "title string, genres string")
    counts = {(r.category, r.word): r.n for r in kw.keyword_counts_by_category(df, "title", "genres", stop_words).collect()}
    assert counts == {("X", "night"): 4, ("X", "day"): 1}


def test_tie_at_cutoff_goes_to_smaller_word(spark, stop_words):
    df = spark.createDataFrame([("b a2 c d", "G"), ("c b", "G")], "title string, genres string")
    top = kw.top_keywords(df, "title", "genres", stop_words, 2, category_out="genre")
    assert top.first().words == ["b", "c"]


def test_stop_words_removed_in_order_with_repeats(spark, stop_words):
    df = spark.createDataFrame([(1, ["the", "son", "x", "x", "le"]), (2, None), (3, [])], "id bigint, t array<string>")
    got = {r.id: r.t for r in kw.remove_stop_words(df, "t", stop_words, ["id"]).collect()}
    assert got == {1: ["x", "x"], 2: [], 3: []}


def test_explode_categories_positions_count_empty_elements(spark):
    df = spark.createDataFrame([(1, "A||B|"), (2, None), (3, "")], "id bigint, g string")
    got = kw.explode_categories(df, "g", out="genre", position="position").orderBy("id", "position").collect()
    assert [(r.id, r.position, r.genre) for r in got] == [(1, 1, "A"), (1, 3, "B")]


def test_plan_has_no_python_and_limits_before_shuffle(spark, stop_words):
    df = spark.createDataFrame([("a b", "G")], "title string, genres string")
    plan = kw.top_keywords(df, "title", "genres", stop_words)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
