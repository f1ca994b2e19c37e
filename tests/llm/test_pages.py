"""Main text, wrappers and derived records of small pages made up for the test."""

from __future__ import annotations

from ledgerloom.llm.page_tree import read_page, visible_text
from ledgerloom.llm.warc import RECORD_END, derive_records, digest, serialized
from ledgerloom.llm.wrappers import Wrapper, align, count, extract_main_text, main_text, matched

ARTICLE = (
    '<!DOCTYPE html><html lang="en"><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body><nav><ul><li>'
    '<a href="/x">Menu</a></ul></nav><!-- ad --><div class="ad">Buy</div><article><h1>A &amp; B</h1><p><b>one\n two<br>three<p>four</b>'
    '</p><form>Name</form><div class="comments">Nice!</div></article><footer>&copy; host &middot; '
)


def test_article_without_surroundings():
    assert main_text(ARTICLE) == "A & B\none two three\nfour"
    assert main_text(None) == main_text("") == main_text("<nav>x</nav>") == ""
    assert visible_text(read_page("a<p>b<p>c<td>d<li>e &lt;b&gt; <b")) == "a\nb\nc\nd\ne <b>"
    assert main_text("<div>" * 3000 + "deep") == "deep"


def test_tree_matching_counts_partners():
    a = ("div", (("p", ()), ("ul", (("li", ()),)), ("h1", ())))
    b = ("div", (("ul", (("li", ()), ("a", ()))), ("h1", ()), ("p", ())))
    assert matched(a, b) == 4 and matched(a, ("p", ())) == 0
    tree, origin = align(a, b)
    assert count(tree) == len(origin) == 7
    assert sum(i is not None and j is not None for i, j in origin) == 4


def page(title, body):
    return f"<body><div><b>My site</b></div><section><h2>{title}</h2><p>{body}</p></section><div><i>All rights</i></div></body>"


def test_what_all_pages_of_a_host_share_is_template(spark):
    rows = [(i, f"https://u@Site.example:80/{i}?q", page(f"title {i}", f"body {i}"), "x") for i in range(20)]
    rows += [(20, "https://other.example/", page("t", "b"), "x"), (21, None, page("t", "b"), None), (22, "https://site.example/z", None, "x"), rows[0]]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string, host string").repartition(4)
    got = extract_main_text(frame)
    assert got.columns == ["page_id", "url", "host", "text"]
    texts = sorted((r.page_id, r.text) for r in got.collect())
    whole = "My site\nt\nb\nAll rights"
    assert texts == sorted([(i, f"title {i}\nbody {i}") for i in range(20)] + [(20, whole), (21, whole), (22, ""), (0, "title 0\nbody 0")])
    assert extract_main_text(frame.limit(0)).count() == 0


def with_box(i, copy=0):
    lines = "".join(f"<p>line {n} of {i}</p>" for n in range(3 + i % 3))
    return f"<body><script>seen({copy})</script><article><h1>title {i}</h1><p>We are a small team</p>{lines}<div>Write to us</div></article></body>"


def test_template_text_inside_articles_is_left_out(spark):
    rows = [(i, f"https://site.example/{i}", with_box(i)) for i in range(12)]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3))
    lines = {i: [f"title {i}", *(f"line {n} of {i}" for n in range(3 + i % 3))] for i in range(12)}
    assert {r.page_id: r.text.split("\n") for r in got.collect()} == lines


def test_copies_and_versions_of_a_page_make_no_template(spark):
    story = "".join(f"<p>part {n}</p>" for n in range(9))
    rare = "<body><div><b>My site</b></div><section><h2>Story</h2><ol><li>first</li></ol>%s</section><div><i>All rights</i></div></body>"
    rows = [(i, "https://one.example/", f"<script>seen({i})</script>" + page("t", "b")) for i in range(4)]
    rows += [(10 + i, f"https://site.example/{i}", page(f"title {i}", f"body {i}")) for i in range(9)]
    rows += [(20 + i, f"https://site.example/story?{i}", rare % (story + f"<p>version {i // 2}</p>")) for i in range(4)]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(40)  # some partitions are empty
    got = {r.page_id: r.text for r in extract_main_text(frame).collect()}
    assert {got[i] for i in range(4)} == {"My site\nt\nb\nAll rights"}
    assert [got[10 + i] for i in range(9)] == [f"title {i}\nbody {i}" for i in range(9)]
    parts = "\n".join(f"part {n}" for n in range(9))
    assert [got[20 + i] for i in range(4)] == [f"Story\nfirst\n{parts}\nversion {i // 2}" for i in range(4)]


def test_deeply_nested_pages_have_a_wrapper():
    one, two = (Wrapper.of_page(read_page("<div>" * 3000 + f"deep {i}")) for i in range(2))
    assert main_text("<div>" * 3000 + "deep 1", Wrapper.from_json(one.fold(two).to_json())) == "deep 1"


def test_derived_records_refer_to_their_response(spark, tmp_path):
    rows = [(1, "https://site.example/a/", ARTICLE, "<urn:uuid:1>"), (2, None, None, None), (2, None, None, None)]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string, source string")
    records = derive_records(frame, record_id="source")
    found = sorted(records.collect(), key=lambda r: (r.source.page_id, r.record_type))
    assert [r.record_type for r in found] == ["conversion", "metadata"] + ["conversion"] * 2 + ["metadata"] * 2
    conversion, metadata = found[:2]
    assert conversion.refers_to == metadata.refers_to == "<urn:uuid:1>"
    assert conversion.source_payload_digest == digest(ARTICLE.encode())
    assert "outlink: https://site.example/x a/@href\r\n" in metadata.block and metadata.block.startswith("title: T\r\nlanguage: en")
    assert found[2].record_id == found[3].record_id and found[2].block == ""
    path = str(tmp_path / "warc")
    serialized(records, "2024-01-31T00:00:00Z").coalesce(1).write.option("lineSep", RECORD_END).text(path)
    written = b"".join(p.read_bytes() for p in (tmp_path / "warc").glob("part-*"))
    for _ in range(6):
        head, _, written = written.partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        block, written = written[: int(fields["Content-Length"])], written[int(fields["Content-Length"]) :]
        assert head.startswith(b"WARC/1.1") and digest(block) == fields["WARC-Block-Digest"] and written[:4] == b"\r\n\r\n"
        written = written[4:]
    assert written == b""
