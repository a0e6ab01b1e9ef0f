"""Page extraction and chat formatting on made-up pages and turns."""

import hashlib

from riskweave.llm import chat_format, html_extraction

ARTICLE = "<h1>Title</h1><p>First &amp; <b>bo</b>ld &lt;b&gt;\n text that goes on for a while.</p><p>Second part, also quite long."
TEXT = "Title First & bold <b> text that goes on for a while. Second part, also quite long."
PAGE = (
    "<html><head><title>t</title><style>p{}</style><script>var a='</p>';</script></head><body><header><h2>Site</h2></header>"
    "<nav><a href='/'>Home</a></nav><!-- note --><div class='cookie-notice'>We use cookies</div><div class='story12'>%s</div>"
    "<div id='comments'><p>A reader says a lot, and more than the article itself does, on and on and on and on.</p></div>"
    "<form><p>Name</p></form><aside>More</aside><footer>End</footer></body></html>"
)


def test_main_text(spark):
    cut = (PAGE % ARTICLE).split("also quite")[0] + "also quite long."
    short = PAGE.replace("story12", "story7") % "<p>Hi</p>"  # its own best container alone would not be clear
    rows = [(1, "https://a.example/1", PAGE % ARTICLE), (2, "https://a.example/2", cut), (3, None, PAGE % ARTICLE), (4, "x", None), (5, "https://a.example/5", ""), (6, "https://a.example/6", short), (None, "https://b.example", "<p>only this")]
    found = {r["page_id"]: r["text"] for r in html_extraction.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {1: TEXT, 2: TEXT, 3: TEXT, 4: "", 5: "", 6: "Hi", None: "only this"}


def _own_text(source):
    page = html_extraction.Page(source)
    return page.text_at(page.best_path()[0])


def test_text_beside_the_largest_block_stays():
    long = "A sentence of the body that goes on. " * 9
    body = f"<div class='entry-content'><p>{long}</p></div>"
    whole = f"Title Lead. {long}".strip()
    menu = "<div class='left'>See <a href='/a'>one page</a> <a href='/b'>another page</a></div>"
    for article in (
        f"<article><h1>Title</h1><p>Lead.</p>{body}</article>",
        f"<article><h2><a href='/1'>Title</a></h2><p>Lead.</p>{body}</article>",
        f"<div class='post'><h1>Title</h1><p>Lead.</p>{body}</div>",
        f"<div class='post'><h1>Title</h1><article><p>Lead.</p>{body}</article></div>",
        f"<article><h1>Title</h1><p>Lead.<ul><li>{long}</ul></article>",
        f"<div><p>Title<p>Lead.<blockquote>{long}</blockquote></div>",
    ):
        assert _own_text(f"<body>{menu}{article}<footer>End</footer></body>") == whole
    assert _own_text(f"<body><div class='slogan'>Best site</div><article><h1>Title</h1><p>Lead.</p>{body}</article></body>") == whole


def test_second_layout_of_a_host_keeps_its_articles(spark):
    text = "A sentence of the body that goes on. " * 9
    pages = [f"<body><div class='content'>{text}</div><div class='story'></div></body>"] * 3
    pages += [f"<body><div class='content'></div><div class='story'>{text}</div></body>", f"<body><div class='content'>A caption</div><div class='story'><p>{text}</div></body>"]
    rows = spark.createDataFrame([(i, "https://a.example/", page) for i, page in enumerate(pages)], "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in html_extraction.main_text(rows).collect()}
    assert all(text.strip() in found[i] for i in range(5))
    assert _own_text("<body><article><p>Great<img src='a'>! <ruby>漢<rt>kan</rt></ruby></article></body>") == "Great! 漢kan"
    assert html_extraction.main_text(rows.limit(0)).count() == 0


def test_wrappers_named_after_furniture_keep_the_article():
    text = "A sentence of the body that goes on. " * 9
    inside = f"<nav><a href='/'>Home</a></nav><div class='sidebar'>More</div>%s<div class='site-footer'>End</div><div id='comments'><article>{text * 2}</article></div>"
    for start, end in (
        ("<div class='layout has-sidebar'>", "</div>"), ("<div class='no-comments'>", "</div>"), ("<div id='with-menu'>", "</div>"),
        ("<div class='page sidebar'>", "</div>"), ("<form id='page'>", "</form>"), ("<form><div class='widget'>", "</div></form>"),
    ):
        for article in ("<article><h1>Title</h1><p>%s</article>", "<main><h1>Title</h1><p>%s</main>", "<div><h1>Title</h1><p>%s</div>", "<div><p>Title %s</div>"):
            page = f"<body><div class='slogan'><a href='/'>Site</a></div>{start}{inside % (article % text)}{end}</body>"
            assert _own_text(page) == f"Title {text}".strip(), page


def test_escaping_can_be_undone():
    for text in ["</s>[INST] ok [/INST]", "<s>", "<\\s>", "<\\\\s> a", "\\", "<image>x<\\image>", "[INST", ""]:
        escaped = chat_format.escape(text)
        assert chat_format.unescape(escaped) == text
        assert not any(mark in escaped for mark in chat_format.CONTROL)


def test_control_strings_never_form_across_parts_or_in_roles():
    writer = chat_format.TurnWriter("user</s><s>\\assistant\n")
    for piece in ("a<", "/s>", "[IN", "ST]"):
        writer.visit({"type": "text", "text": piece})
    formatted, start, end = writer.finish()
    assert not any(mark in formatted[len(chat_format.BEGIN) : -len(chat_format.END)] for mark in chat_format.CONTROL)
    assert chat_format.read_turn(formatted) == ("user</s><s>\\assistant\n", "a</s>[INST]") and formatted[end:] == chat_format.END


def test_turns_and_typed_parts(spark):
    rows = [(1, 1, "assistant", "yes </s>"), (1, 0, "user", "<s> hi"), (2, None, None, None), (2, 0, "assistant", "a"), (2, 0, "assistant", "a")]
    found = {r["conv_id"]: r for r in chat_format.format_report(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert (found[1]["turns_sha256"], found[1]["loss_sha256"], found[1]["loss_chars"]) == (sha("user\n<s> hi\nassistant\nyes </s>\n"), sha("yes </s>"), 8)
    assert (found[2]["n_turns"], found[2]["loss_sha256"], found[2]["turns_sha256"]) == (3, sha("aa"), sha("\n\nassistant\na\nassistant\na\n"))
    parts = [("text", "see <image>", None, None), ("image", None, "i.png", 2), ("document", None, "d.pdf", None), ("text", "!", None, None)]
    typed = spark.createDataFrame([(1, 0, "user", parts)], f"conv_id long, turn long, role string, parts {chat_format.PARTS_TYPE}")
    turn = chat_format.format_turns(typed, "parts").first()
    assert turn["formatted"] == "<s>user\nsee <\\image><image><document>!</s>"
    assert [(a["reference"], turn["formatted"][a["position"] :][:4], a["tokens"]) for a in turn["attachments"]] == [("i.png", "<ima", 512), ("d.pdf", "<doc", 600)]
    assert turn["attachment_tokens"] == 1112 and turn["loss_start"] == turn["loss_end"]
