"""Small made-up pages with labels, from which the page model counts its parameters.

``data-main`` marks an element as main text together with all below it, except for elements
marked ``data-main="no"`` and theirs. The pages show common layouts: with and without
semantic elements, short and long articles, and the usual surroundings.
"""

_LONG = "Words of an article that go on for a while and carry what the page is about, sentence after sentence. " * 3
_SHORT = "A short line of text."
_LINKS = "".join(f'<li><a href="/{i}">Topic {i}</a></li>' for i in range(6))
_HEAD = '<head><meta charset="utf-8"><title>Page</title><style>p{}</style><script>var a=1;</script></head>'
_MENU = f"<nav><ul>{_LINKS}</ul></nav>"
_FOOTER = f'<footer><p>&copy; Some site. {_SHORT}</p><a href="/x">Terms</a></footer>'
_PARAGRAPHS = f"<p>{_LONG}</p><p>{_SHORT}</p><p><b>{_SHORT}</b> {_LONG} <a href='/y'>source</a></p><p>{_LONG}</p>"
_COMMENTS = "".join(f'<div class="comment"><p class="author">Reader</p><p>{text}</p></div>' for text in (_SHORT, _LONG, _SHORT))

_FIGURES = "<tr><th>Year</th><th>Total</th></tr>" + "".join(f"<tr><td>{i}</td><td>{i * 10}</td></tr>" for i in range(1, 4))
_SOURCES = "".join(f'<li><a href="https://example.org/{i}">A source of this article, number {i}</a></li>' for i in range(4))

LABELLED_PAGES = (
    f"<html>{_HEAD}<body>{_MENU}<div class='ad'>{_SHORT}</div><article data-main><h1>Title</h1>{_PARAGRAPHS}</article>{_FOOTER}</body></html>",
    f"<html>{_HEAD}<body>{_MENU}<div class='ad banner'>{_LONG}</div><article data-main><h1>Title</h1><p>{_SHORT}</p></article>{_FOOTER}</body></html>",
    f"<html>{_HEAD}<body><header><h1>Site name</h1><p>{_SHORT}</p>{_MENU}</header><main data-main><h2>Title</h2>{_PARAGRAPHS}"
    f"<ul><li>{_SHORT}</li><li>{_LONG}</li></ul></main><aside><h3>Related</h3><ul>{_LINKS}</ul><p>{_LONG}</p></aside>{_FOOTER}</body></html>",
    f"<html>{_HEAD}<body><div id='header'><a href='/'>Home</a></div><div class='menu'><ul>{_LINKS}</ul></div>"
    f"<div class='content' data-main><h1>Title</h1>{_PARAGRAPHS}<blockquote>{_LONG}</blockquote></div>"
    f"<div class='sidebar'><p>{_LONG}</p><ul>{_LINKS}</ul></div><div id='footer'><p>{_SHORT}</p></div></body></html>",
    f"<html>{_HEAD}<body><div class='cookie notice'><p>{_LONG}</p><button>Accept</button></div><article data-main><header><h1>Title</h1>"
    f"</header><section>{_PARAGRAPHS}</section><div class='share social' data-main='no'><a href='/s'>Share</a></div>"
    f"<aside data-main='no'><p>{_LONG}</p></aside></article><section class='comments'><h2>Comments</h2>{_COMMENTS}</section>{_FOOTER}</body></html>",
    f"<html>{_HEAD}<body>{_MENU}<form class='newsletter'><p>{_LONG}</p><label>Mail</label><input><button>Send</button></form>"
    f"<div class='post' data-main><h1>Title</h1><div class='entry'>{_PARAGRAPHS}<table><tr><td>{_SHORT}</td><td>{_SHORT}</td></tr></table></div>"
    f"<div class='ad sponsored' data-main='no'><p>{_LONG}</p></div></div><div id='comments'><ol>{_COMMENTS}</ol></div>{_FOOTER}</body></html>",
    f"<html>{_HEAD}<body><article data-main><h1>Title</h1><p>{_SHORT}</p><nav data-main='no'><ul>{_LINKS}</ul></nav><form data-main='no'>"
    f"<label>{_SHORT}</label><input></form><p>{_LONG}</p><div class='advert promo' data-main='no'>{_SHORT}</div>"
    f"<footer data-main='no'><p>{_LONG}</p></footer></article><div class='popup notice'>{_SHORT}</div></body></html>",
    f"<html>{_HEAD}<body><div data-main><h1>Title</h1>{_PARAGRAPHS}</div><div class='related'><ul>{_LINKS}</ul></div></body></html>",
    f"<html>{_HEAD}<body>{_MENU}<article data-main><h1>Title</h1><p>{_LONG}</p><table>{_FIGURES}</table><p>{_SHORT}</p>"
    f"<h2>Sources</h2><ul>{_SOURCES}</ul></article><aside><ul>{_LINKS}</ul></aside>{_FOOTER}</body></html>",
    f"<html>{_HEAD}<body>{_MENU}<main data-main><h1>Title</h1><p>{_SHORT}</p><table><thead><tr><th>A</th><th>B</th></tr></thead><tbody>{_FIGURES}"
    f"</tbody></table><ol>{_SOURCES}</ol><dl><dt>Term</dt><dd>{_SHORT}</dd></dl><pre><code>x = 1</code></pre></main>{_FOOTER}</body></html>",
    f"<html>{_HEAD}<body>{_MENU}<article data-main><p>{_SHORT}</p><h2>Links</h2><ul>{_LINKS}</ul></article>"
    f"<div class='related'><ul>{_LINKS}</ul></div></body></html>",
    f"<html>{_HEAD}<body><header><p>{_SHORT}</p></header><main data-main><p>{_SHORT}</p><p>{_SHORT}</p></main><footer>{_SHORT}</footer></body></html>",
    f"<html>{_HEAD}<body><header><h1>Site name</h1></header><article data-main><h1>Title</h1><p>{_SHORT}</p></article>"
    f"<form><label>{_SHORT}</label><input></form></body></html>",
)
