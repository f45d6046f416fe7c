import os
import random

import pytest

from tickfold.llm.html_text import blocks, common, extract_text, main_text

PAGE = (
    '<!DOCTYPE html><html><head><title>T</title><script>var t="</p>";</script></head><body><header><h2>Site</h2></header>'
    '<nav><ul><li><a href="/">Home</a></ul></nav><!-- ad <p> --><div class="top ad">Buy</div><article><h1>Title &amp;amp; more</h1>'
    "<p><b>One\n two<br>three<p>Four &lt;5&gt;</p><aside>See also</aside><div id='comments'><p>First!</div><p class=notice>Old<p>End</article>"
    "<footer>&copy; us</footer>"
)


def length(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        last = 0
        for j, y in enumerate(b):
            last, row[j + 1] = row[j + 1], last + 1 if x == y else max(row[j], row[j + 1])
    return row[-1]


def test_common_is_a_longest_subsequence():
    rng = random.Random(1)
    for _ in range(500):
        a, b = (rng.choices("abcd", k=rng.randint(0, 25)) for _ in range(2))
        found = common(a, b)
        rest = iter(b)
        assert found == sorted(set(found)) and all(a[i] in rest for i in found)
        assert len(found) == length(a, b)
    assert len(common(["x"] * 20_000 + ["a"], ["b"] + ["x"] * 20_000)) == 20_000


def test_marked_article(spark):
    text = "Title &amp; more\nOne two three\nFour <5>\nEnd"
    assert [t for t, part in blocks(PAGE) if part == "main"] == text.split("\n")
    rows = [(1, "http://a/x", PAGE), (2, "http://a/y", PAGE), (2, "http://a/y", PAGE), (3, None, PAGE), (4, "http://b/", None), (5, "http://b/", "")]
    got = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted((r["page_id"], r["text"]) for r in got) == [(1, text), (2, text), (2, text), (3, text), (4, ""), (5, "")]


def test_frame_without_marks_is_found_by_comparison(spark):
    page = "<div>My site</div><div>Story {0} begins.</div><div>And so {0} ends.</div><div>All about us</div>"
    rows = [(i, f"http://a/{i}", page.format(i)) for i in range(9)] + [(100, "http://b/", "<p>Alone &mdash; " + "x " * 100_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in extract_text(pages.coalesce(1)).collect()}
    assert all(got[i] == f"Story {i} begins.\nAnd so {i} ends." for i in range(9))
    assert got[100].startswith("Alone — x x")
    assert extract_text(pages.limit(0)).count() == 0


def test_copies_are_not_the_frame(spark):
    page = "<div>My site</div><div>Story {0} begins.</div><div>And so {0} ends.</div><div>All about us</div>"
    rows = [(10 * i + copy, f"http://a/{i}?{copy}", page.format(i)) for i in range(4) for copy in range(3)] + [(100, "http://b/", page.format(9))] * 2
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = sorted((r["page_id"], r["text"]) for r in extract_text(pages.coalesce(1)).collect())
    alone = "My site\nStory 9 begins.\nAnd so 9 ends.\nAll about us"
    assert got == [(10 * i + copy, f"Story {i} begins.\nAnd so {i} ends.") for i in range(4) for copy in range(3)] + [(100, alone)] * 2


@pytest.mark.parametrize("partitions, pages_per_block", [(1, 2000), (6, 2000), (24, 2000), (6, 40), (24, 7), (3, 2)])
def test_texts_do_not_depend_on_how_pages_are_dealt(spark, partitions, pages_per_block):
    rng = random.Random(5)
    rows = []
    for host, count in (("a", 90), ("b", 30), ("c", 1)):
        for _ in range(count):
            story = rng.choice([0, 0, 0, *range(1, 40)])  # many copies of one page
            menu = f"<div>Part {rng.randint(0, 2)}</div>"
            page = f"<div>Site {host}</div>{menu}<div>Story {story}</div><div>All about us</div>"
            rows.append((len(rows), f"http://{host}/{rng.choice('xyz')}/{story}", page))
    rows += [(None, "http://a/y/3", "<p>No number</p>"), (5, "http://a/y/3", "<p>Five again</p>"), rows[7]]

    def place(row):  # pages of the same URL by number, then by the order of their digests
        return row[1].split("/")[2], row[1].split("/", 3)[3], -1 if row[0] is None else row[0]

    lines = {row: blocks(row[2]) for row in rows}
    order, want = sorted(rows, key=place), []
    for at, row in enumerate(order):
        near = []
        for side in (order[:at][::-1], order[at + 1 :]):
            other = next((o for o in side if place(o)[0] == place(row)[0] and lines[o] != lines[row]), None)
            near += [other] if other else []
        other = max(near, key=lambda o: len(os.path.commonprefix([o[1], row[1]])), default=None)
        want.append((str(row[0]), main_text(lines[row], lines[other] if other else [])))
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(partitions)
    got = extract_text(pages, pages_per_block).collect()
    assert sorted((str(r["page_id"]), r["text"]) for r in got) == sorted(want)


def test_wrappers_named_like_side_parts():
    main = lambda page: [t for t, part in blocks(page) if part == "main"]
    story = "<article class='post comments-open'><header>Title</header><p>Story<div class=comments><article>First!</article></div></article>"
    frame = "<nav>Home</nav>{}<div class=ad>Buy</div><footer>Us</footer>"
    for wrapper in ("<body class='has-sidebar'>{}</body>", "<form id=f>{}</form>", "<div class='with sidebar'>{}</div>", "<main class=widget><h1>Top</h1><div class=sidebar>{}</div></main>"):
        for page in (wrapper.format(frame.format(story)), frame.format(wrapper.format(story))):
            assert [t for t in main(page) if t != "Top"] == ["Title", "Story"], page
    assert main(story + "<div class=related><article>Other</article></div>") == ["Title", "Story"]
    assert blocks("<form><nav>Home</nav><p>Story</form>") == [("Home", "side"), ("Story", "body")]


def test_broken_markup():
    for page in ("<", "<p", "<p a='", "<<p>>x", "</div></p>", "<script>x", "<!-- x", "<p a=\"" + "x" * 100_000, "<" * 50_000):
        blocks(page)
