"""Near duplicates, benchmark leaks, page text and section tokens against plain versions."""

import random
from itertools import combinations

import numpy as np

from cairn.llm import benchmark_leaks, html_text, near_duplicates, token_counts
from cairn.llm.tokens import default_vocabulary
from cairn.operators.graph import connected_components


def shingle_set(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def test_near_duplicate_groups_match_all_pairs(spark):
    # Made up for the test: families of texts with a few replaced words, copies, a shared passage and odd rows.
    r = random.Random(4)
    words = [f"w{i}" for i in range(2000)]
    passage = r.choices(words, k=40)
    texts = [None, "", " ", "one two", "One  two", "one"]
    for _ in range(12):
        base = r.choices(words, k=r.choice([6, 30, 90, 200]))
        for _ in range(14):
            changed = [r.choice(words) if r.random() < r.choice([0, 0.01, 0.04]) else w for w in base]
            texts.append(" ".join(changed))
    texts += [" ".join(passage + r.choices(words, k=r.randint(5, 40))) for _ in range(80)]
    ids = list(range(len(texts)))
    r.shuffle(ids)
    docs = spark.createDataFrame([(i, t, 1) for i, t in zip(ids, texts)], "doc_id long, text string, component_id int")
    got = {x.doc_id: x for x in near_duplicates.near_duplicate_groups(docs).collect()}
    sets = {i: shingle_set(t) for i, t in zip(ids, texts)}
    group = {i: i for i in ids}
    for _ in ids:  # spread the smallest id along the links until nothing changes
        before = dict(group)
        for a in ids:
            for b in ids:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= 75 * (len(sets[a]) + len(sets[b]) - common):
                    group[a] = min(group[a], group[b])
        if group == before:
            break
    assert {i: got[i].component_id for i in ids} == group
    assert all(got[i].n_shingles == len(sets[i]) and got[i].kept == (group[i] == i) for i in ids)


def test_signatures_within_the_distance_share_a_key():
    r = np.random.default_rng(2)
    one = r.integers(0, 2**16, near_duplicates.SYMBOLS, dtype=np.uint16)
    chunks = near_duplicates.SYMBOLS // near_duplicates.CHUNK
    for _ in range(200):
        two = one.copy()
        two[r.choice(len(two), near_duplicates.MOST_DIFFERENCES, replace=False)] ^= 1
        assert ((one != two).reshape(chunks, -1).sum(axis=1) <= 1).any()


def test_components_of_chains_and_repeats(spark):
    links = [(i, i + 1) for i in range(30)] + [(50, 40), (40, 50), (60, 60), (None, 3)]
    rows = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted(map(tuple, rows)) == [(i, 0) for i in range(31)] + [(40, 40), (50, 40)]


def test_leaks_survive_replaced_words(spark):
    # Made up for the test: passages put into longer texts, some with replaced words.
    r = random.Random(8)
    words = [f"v{i}" for i in range(3000)]
    items = [r.choices(words, k=n) for n in (40, 20, 12, 6, 3)]
    around = lambda middle: " ".join(r.choices(words, k=70) + middle + r.choices(words, k=50))
    swapped = ["other" if i % 8 == 3 else w for i, w in enumerate(items[0])]
    texts = [around(items[0]), around(swapped), around(items[1]).upper(), around(items[2]), around(items[3]), around(items[4])]
    texts += [around(items[0][:20]), around([]), None, "", " ".join(items[1])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    table = [(i, " ".join(t)) for i, t in enumerate(items)] + [(8, None), (9, "")]
    benchmark = spark.createDataFrame(table, "item_id long, text string")
    found = {(x.doc_id, x.item_id) for x in benchmark_leaks.benchmark_leaks(docs, benchmark).collect()}
    assert found == {(0, 0), (1, 0), (2, 1), (3, 2), (4, 3), (5, 4), (6, 0), (10, 1)}
    assert benchmark_leaks.benchmark_leaks(docs, benchmark.limit(0)).count() == 0


def test_a_seed_fits_between_any_quarter_of_replaced_words():
    # Longer items are made up of stretches of 12 to 23 words, one of which has at most a quarter replaced.
    for n in range(5, 24):
        seeds = [sum(1 << at + k for k in mask) for mask in benchmark_leaks.masks_for(n) for at in range(n - mask[-1])]
        for replaced in combinations(range(n), n // 4):
            gone = sum(1 << k for k in replaced)
            assert any(not seed & gone for seed in seeds), (n, replaced)


def test_leaks_of_short_items_with_replaced_words(spark):
    # Made up for the test: items of 5 to 20 words with a quarter of the words replaced at random places.
    r = random.Random(3)
    words = [f"s{i}" for i in range(3000)]
    items = [r.choices(words, k=n) for n in range(5, 21) for _ in range(4)]
    texts = []
    for item in items:
        gone = r.sample(range(len(item)), len(item) // 4)
        texts.append(" ".join(["before"] * 9 + ["other" if i in gone else w for i, w in enumerate(item)] + ["after"] * 9))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    found = {(x.doc_id, x.item_id) for x in benchmark_leaks.benchmark_leaks(docs, benchmark).collect()}
    assert found == {(i, i) for i in range(len(items))}


def test_leaks_of_long_passages_of_longer_items(spark):
    # Made up for the test: 100, 30 and 10 words of an item of 200, and 30 with every sixth word replaced.
    item = [f"p{i}" for i in range(200)]
    swapped = ["other" if i % 6 == 2 else w for i, w in enumerate(item[150:180])]
    texts = [" ".join(["before"] * 20 + part + ["after"] * 20) for part in (item[50:150], item[:30], item[:10], swapped)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    got = sorted(map(tuple, benchmark_leaks.benchmark_leaks(docs, benchmark).collect()))
    assert got == [(0, 7, 200, 100), (1, 7, 200, 30), (3, 7, 200, 25)]


def test_page_text_leaves_out_what_surrounds_the_article(spark):
    # Made up for the test: one host with a full template, and odd pages.
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body><header>Site</header><nav><a>Menu</a></nav>
    <div class="cookie-notice">We use cookies</div><main><article><h1>Title %d &amp; more</h1><p>First <b>bold</b>
    text<br>line &lt;here&gt;</p><script>var a = "</p>";</script><div class="ad">Buy</div><p>Second %d<p>Third</article>
    <section id="comments"><p>Nice!</p></section></main><aside>Side</aside><form>Search</form><footer>Foot</footer></body></html>"""
    rows = [(i, "http://a.org/x", page % (i, i)) for i in range(5)]
    rows += [(10, None, "plain &eacute; text"), (11, "http://b.org", None), (12, "http://b.org", ""), (13, "http://a.org/", "<p>Bare</p><nav>x</nav>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 as host", "2 as main")
    got = {x.page_id: x for x in html_text.main_text(pages).collect()}
    for i in range(5):
        assert got[i].text == f"Title {i} & more\nFirst bold text line <here>\nSecond {i}\nThird"
        assert got[i].n_chars == len(got[i].text)
    assert [got[i].text for i in (10, 11, 12, 13)] == ["plain é text", "", "", "Bare"]
    assert html_text.main_text(pages.limit(0)).count() == 0


def hosts_text(spark, bodies):
    """Text of page 1 of hosts with three pages each, which differ in the number put for #."""
    rows = [(10 * h + i, f"http://h{h}.org/{i}", f"<body>{b.replace('#', str(i))}</body>") for h, b in enumerate(bodies) for i in range(3)]
    got = {x.page_id: x.text for x in html_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    return [got[10 * h + 1] for h in range(len(bodies))]


def test_page_text_has_all_containers_of_the_article(spark):
    body = f"<div class='body'><p>{'long text ' * 20}#</p></div>"
    story = "Title 1\n" + "long text " * 20 + "1"
    got = hosts_text(spark, [
        f"<article><h1>Title #</h1>{body}</article><div>Imprint</div>",
        f"<main><h1>Title #</h1><article>{body}</article></main>",
        f"<div>Site</div><div id='story'><div><h1>Title #</h1></div><div>{body}</div></div><div>Imprint</div>",
        f"<div>Site</div>{body}<div>Imprint</div>",
    ])
    assert got == [story, story, story, story.partition("\n")[2]]


def test_names_do_not_hide_an_article(spark):
    text = f"<p>{'long text ' * 20}#</p>"
    story = "long text " * 20 + "1"
    comments = f"<div id='comments'>{text}{text}</div>"
    got = hosts_text(spark, [
        f"<main class='content with-sidebar'>{text}<div class='sidebar'>Side #</div></main>",
        f"<div id='share-prices'>{text}</div><div class='share'>Share #</div>",
        f"<main><h1>Title #</h1><div id='share-prices'>{text}</div></main>",
        f"<div class='page with-sidebar'><div class='login-news'>{text}</div><div class='sidebar'>Side #</div></div>",
        f"<main><article>{text}</article>{comments}</main>",
    ])
    assert got == [story, story, f"Title 1\n{story}", story, story]


def test_tokens_go_to_the_section_with_most_of_them():
    starts, ends = np.array([0, 2, 5, 9]), np.array([2, 5, 9, 10])
    n, shared = token_counts.attribute(starts, ends, np.array([0, 4, 7, 10]))
    assert n.tolist() == [2, 1, 1] and shared.tolist() == [1, 1, 0]


def test_section_tokens_add_up(spark):
    texts = [None, "", "\n", "One two\n\nthree é\n", "no break"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = sorted(token_counts.section_tokens(docs, default_vocabulary()).collect())
    got = [(r.doc_id, r.section, r.start, r.end, r.n_tokens) for r in rows]
    assert got == [(0, 0, 0, 0, 0), (1, 0, 0, 0, 0), (2, 0, 0, 1, 0), (3, 0, 0, 8, 2), (3, 1, 8, 9, 0), (3, 2, 9, 17, 2), (4, 0, 0, 8, 2)]


def test_page_text_beside_unusual_markup(spark):
    # Made up for the test: markup and surroundings that a list of tags and names alone would misread.
    extras = {
        "icon": "<svg class='i'/>",
        "custom": "<title-bar>{own}</title-bar>",
        "comments": "</article><div class='discussion'><p>A reader says {own}.</p></div><article>",
        "notice": "<div class='x1'>Subscribers get more.</div>",
        "quoted": "<img title=\"a>b\" alt='</p>'>",
    }
    rows, want = [], {}
    for kind, extra in extras.items():
        for i in range(6):
            own = f"{kind} number {i} " * 12
            html = f"<html><body><nav>Menu</nav><main><article>{extra.format(own=f'part {i}')}<p>{own}</p></article></main></body></html>"
            want[len(rows)] = (f"part {i}\n" if kind == "custom" else "") + own.strip()
            rows.append((len(rows), f"http://{kind}.example/{i}", html))
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in html_text.main_text(pages).collect()}
    assert {i: " ".join(t.split()) for i, t in got.items()} == {i: " ".join(t.split()) for i, t in want.items()}
