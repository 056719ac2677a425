"""Generate synthetic HTML test pages that wrap known article text in random layouts."""

import html

MARKUP_STYLES = ("elements", "classes", "codes", "nothing")
_ELEMENTS = {
    "menu": "nav",
    "sidebar": "aside",
    "story": "article",
    "header": "header",
    "footer": "footer",
}


def generate_page(rng, markup_style, paragraphs, filler):
    """Return a page's HTML and article text. `markup_style` controls how sections are labeled."""
    obfuscated_classes = {}

    def sample_text(max_length):
        return html.escape(
            rng.choice(filler)[: rng.randint(max_length // 3, max_length)]
        )

    def render(role, *content):
        tag = _ELEMENTS.get(role, "div") if markup_style == "elements" else "div"
        obfuscated_class = obfuscated_classes.setdefault(
            role, "".join(rng.choices("qwxzkjv", k=4))
        )
        class_name = {"codes": obfuscated_class, "nothing": ""}.get(markup_style, role)
        return (
            f"<{tag}{class_name and f' class={class_name}'}>{''.join(content)}</{tag}>"
        )

    def maybe_include(content):
        return content if rng.random() < 0.6 else ""

    def render_links():
        return (
            "<ul>"
            + "".join(f"<li><a href='/'>{sample_text(40)}</a>" for _ in range(6))
            + "</ul>"
        )

    text_blocks, body = ["A title"], []
    for paragraph in paragraphs:
        template = rng.choice(
            ["<p>{}</p>"] * 8 + ["<blockquote>{}</blockquote>", "<ul><li>{}</ul>"]
        )
        if rng.random() < 0.15:
            text_blocks.append("A heading")
            body.append("<h2>A heading</h2>")
        text_blocks.append(paragraph)
        body.append(template.format(html.escape(paragraph)))
        if rng.random() < 0.1:
            body.append(render("advert", sample_text(90)))
    body_html = rng.choice(["".join(body), render("text", *body)])
    comment_items = (
        render("comment", f"<b>{sample_text(12)}</b><p>{sample_text(300)}</p>")
        for _ in range(rng.randint(2, 8))
    )
    comments = maybe_include(
        render("comments", maybe_include("<h3>Comments</h3>"), *comment_items)
    )
    inner_comments, outer_comments = rng.choice([(comments, ""), ("", comments)])
    sidebar = maybe_include(render("sidebar", f"<p>{sample_text(200)}", render_links()))
    columns = (
        render("story", "<h1>A title</h1>", body_html, inner_comments),
        outer_comments,
        sidebar,
    )
    page = [
        render("header", sample_text(30), render("menu", render_links())),
        maybe_include(
            render("notice", f"<p>{sample_text(200)}</p><button>OK</button>")
        ),
        rng.choice(["".join(columns), render("columns", *columns)]),
        render("footer", f"<p>{sample_text(150)}</p>"),
    ]
    return f"<html><body>{''.join(page)}</body></html>", " ".join(
        " ".join(text_blocks).split()
    )
