"""The Merkle manifest, the periodic runs and the main text of pages, against plain versions on small made-up rows."""

import hashlib
import random
import re

import pyarrow as pa
import pytest

from keelson.llm import html_text, merkle, periodic_runs
from keelson.llm.words import word_hashes


def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def levels(nodes):
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([digest(*out[-1][i : i + 2]) for i in range(0, len(out[-1]), 2)])
    return out


def siblings(tree, at):
    """The other node of each pair on the way up, if any, and whether it stands before."""
    found = []
    for level in tree[:-1]:
        if at ^ 1 < len(level):
            found.append((level[at ^ 1], at % 2 == 1))
        else:
            found.append(("", False))
        at //= 2
    return found


@pytest.mark.parametrize("sizes", [{"en": 2500, "de": 1024, None: 1025, "é": 1, "Z": 3}, {None: 1}, {"en": 1}])
def test_merkle_proofs_equal_a_plain_tree(spark, sizes):
    rows = [(None if i % 50 == 7 else i // 2, lang, digest(str(lang), str(i)), digest("other") if i % 9 == 0 else None) for lang, n in sizes.items() for i in range(n)]
    random.Random(4).shuffle(rows)
    table = spark.createDataFrame(rows, "doc_id bigint, lang string, leaf string, received string").withColumnRenamed("doc_id", "part")
    found = merkle.prove(table, id_col="part", claim="received").collect()
    groups = {lang: sorted((r for r in rows if r[1] == lang), key=lambda r: (r[0] is not None, r[0] or 0, r[2])) for lang in sizes}
    order = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: levels([r[2] for r in groups[lang]]) for lang in order}
    top = levels([trees[lang][-1][0] for lang in order])
    want = set()
    for k, lang in enumerate(order):
        for i, (row_id, _, leaf, received) in enumerate(groups[lang]):
            steps = siblings(trees[lang], i) + siblings(top, k)
            folded = received or leaf
            for other, before in steps:
                folded = digest(other, folded) if before else digest(folded, other)
            proof = tuple(f"{other}:" if before else f":{other}" for other, before in steps)
            want.add((row_id, leaf, trees[lang][-1][0], top[-1][0], proof, folded, folded == top[-1][0]))
    assert len(found) == len(rows) and {(*r[:4], tuple(r.proof), *r[5:]) for r in found} == want
    assert all(r.verified == (merkle.fold(r.leaf, r.proof) == r.root == r.folded_root) for r in found)


def test_merkle_of_nothing_and_record_digests(spark):
    assert merkle.prove(spark.createDataFrame([], "doc_id bigint, lang string, leaf string")).collect() == []
    row = spark.createDataFrame([(12, "é:", None)], "a int, b string, c string")
    found = row.select(merkle.record_digest(row.a, row.b, row.c)).first()[0]
    assert found == digest("2:12", "3:é:", "-")
    assert row.select(merkle.proof_digest(merkle.F.array(merkle.F.lit("ab:"), merkle.F.lit(":"), merkle.F.lit(":cd")))).first()[0] == digest("abcd")


def plain_runs(words, least):
    """All maximal repetitions, found by comparing the words at every distance."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            if i - start + period >= max(least, 2 * period):
                found.setdefault((start, i - start + period), period)
            i += 1
    return sorted((start, length, period) for (start, length), period in found.items())


def looping_texts(seed):
    rng = random.Random(seed)
    for _ in range(150):
        letters, n = "abcdefg"[: rng.choice([1, 2, 2, 3, 5])], rng.choice([0, 1, 2, 13, 40, 90])
        text = rng.choices(letters, k=n)
        period = rng.randint(1, max(1, n // 2))
        yield [text[i % period] for i in range(n)] if rng.random() < 0.4 else text


def test_runs_equal_a_comparison_at_every_distance():
    texts = list(looping_texts(1))
    words, bounds = word_hashes(pa.array([" ".join(t) for t in texts]))
    for least in (2, 12):
        found = periodic_runs.find_runs(words, bounds, least)
        for i, text in enumerate(texts):
            assert sorted(map(tuple, found[found[:, 0] == i, 1:].tolist())) == plain_runs(text, least)


def test_runs_of_documents(spark):
    # Made-up texts: loops inside other words, one very long loop, and odd rows.
    texts = [*(" \n".join(t) for t in looping_texts(2)), "x y " * 30_000 + "x", "Ab ab " * 7, None, "", " \t", "no loop at all"]
    rows = [(i if i % 20 else None, t, "clash") for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, runs string")
    found = {(r.doc_id, tuple(map(tuple, r.runs)), r.collapsed) for r in periodic_runs.repeated_runs(table).collect()}
    want = set()
    for row_id, text, _ in rows:
        words = (text or "").split()
        runs = plain_runs(words, 12) if len(words) < 1000 else [(0, 60_001, 2)]
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        want.add((row_id, tuple(runs), " ".join(w for i, w in enumerate(words) if i not in dropped)))
    assert found == want
    report = {r.doc_id: r for r in periodic_runs.run_report(table).collect()}
    assert report[151].n_runs == 1 and (report[151].start, report[151].length, report[151].period, report[151].exponent_milli) == (0, 14, 2, 7000)
    assert report[151].runs_sha256 == digest("0,14,2\n") and report[151].collapsed_sha256 == digest("Ab ab")
    assert report[155].start is None and report[155].runs_sha256 == digest("")
    assert periodic_runs.repeated_runs(table.limit(0)).collect() == []


# Invented pages: the same article in several layouts.
ARTICLE = "<h1>A long day</h1><p>It rained, and <a href=x>the river</a> rose; nobody slept.<p>By noon&nbsp;the\n water fell.<ul><li>one<li>two &lt;3</ul>"
TEXT = "A long day\nIt rained, and the river rose; nobody slept.\nBy noon the water fell.\none\ntwo <3"
COMMENT = "<p>What a fine report, thank you, I read every word of it, twice, and so did my aunt.</p>"
LAYOUTS = [
    "<html><head><title>T</title><style>p{}</style></head><body><nav><a>Home</a></nav><article>{}</article><footer>c</footer></body></html>",
    "<body class='has-sidebar'><div class=header><h1>Site</h1></div><div id=main>{}</div><div class='comments'>" + COMMENT + "</div>",
    "<div class='with-sidebar'><div class='cookie-notice'>We use cookies, as all do.</div><div>{}</div><aside>Read on</aside></div>",
    "<form id=page>{}</form><script>if (a < b) document.write('<p>no</p>')</script><form class=search>Find <input></form>",
    "<main><article>{}</article><section id=comments><article class=comment>" + COMMENT * 3 + "</article></section></main>",
    "<table><tr><td class=menu><a>Home</a><td>{}</table><!-- <p>unseen</p> --><div hidden>unseen</div><noscript>Turn it on.</noscript>",
]


def test_main_text_in_several_layouts():
    for layout in LAYOUTS:
        assert html_text.extract(layout.replace("{}", ARTICLE)) == TEXT, layout


def test_main_text_of_odd_pages(spark):
    pages = {
        None: "", "": "", "only text": "only text", "a < b &am <br>c": "a < b &am c", "<p>cut off <a hre": "cut off", "<p>x<!-- open": "x",
        "<![x[y]]><p>z</": "z", "<title>t</title>": "", "<div>" * 5000 + "deep" + "<b>" * 5000: "deep", "<p>" + "w. " * 100_000: ("w. " * 100_000).strip(),
    }
    table = spark.createDataFrame([(i, p, "u") for i, p in enumerate(pages)], "page_id int, html string, text string")
    found = html_text.extract_pages(table)
    assert found.columns == ["page_id", "text"] and dict(found.collect()) == dict(enumerate(pages.values()))


def test_page_reader_takes_any_markup():
    parts = re.findall(r"\S+", "<![foo[x]]> <! <!-- --> </ < > <a b=' \" <p> </p> <div class=x> </div> <script> </script> text &am &#x <td> <li> <table> <h1> <head> <form> </form> <article>")
    rng = random.Random(0)
    for _ in range(5000):
        html_text.extract("".join(rng.choices(parts, k=rng.randint(1, 14))))
