"""Small made-up pages whose article element marks the main text.

They show the layouts that web pages share, so that scores for names such as ``comment-list`` or
``share-buttons`` are learned even where the pages at hand lack them.
"""

# What stands around the main text on many pages. ``{}`` stands for some words.
BESIDE = """
<nav class="menu main-menu navbar"><ul><li>{}</li><li>{}</li></ul></nav>
<header class="site-header masthead" id="header"><h1 class="logo brand">{}</h1><p class="tagline">{}</p></header>
<div class="header top-bar"><div class="logo">{}</div><ul class="menu"><li>{}</li></ul></div>
<div class="breadcrumbs breadcrumb"><ul><li>{}</li><li>{}</li></ul></div>
<aside class="sidebar widget" id="sidebar"><h3>{}</h3><ul><li>{}</li></ul><p>{}</p></aside>
<div class="sidebar widget-area"><div class="widget"><h2>{}</h2><p>{}</p></div></div>
<div class="related recommended related-posts"><h2>{}</h2><ul><li>{}</li><li>{}</li></ul></div>
<section class="more-stories popular trending"><h3>{}</h3><div class="teaser"><p>{}</p></div></section>
<div class="share-buttons social"><ul><li>{}</li></ul></div>
<div class="sharing social-links follow">{}</div>
<div class="comment-list comments" id="comments"><h3>{}</h3><div class="comment"><p>{}</p></div></div>
<section class="comments replies"><ol><li class="comment reply"><p>{}</p></li><li><p>{}</p></li></ol></section>
<div class="discussion respond" id="disqus"><p>{}</p></div>
<div class="ad ads advert">{}</div>
<div class="advertisement sponsored promo"><div>{}</div><p>{}</p></div>
<div class="banner promotion sponsor"><p>{}</p></div>
<div class="cookie-notice cookies consent gdpr"><p>{}</p><button>{}</button></div>
<div class="notice alert popup modal overlay"><p>{}</p></div>
<form class="search login" id="search"><fieldset><div>{}</div></fieldset><select><option>{}</option></select></form>
<div class="newsletter subscribe signup subscription"><h3>{}</h3><p>{}</p><form><p>{}</p></form></div>
<noscript><p>{}</p></noscript>
<template><div><p>{}</p></div></template>
<nav><ul><li>{}</li></ul></nav>
<nav>{}</nav>
<aside><p>{}</p></aside>
<aside>{}</aside>
<header>{}</header>
<footer><p>{}</p></footer>
<footer>{}</footer>
<button>{}</button>
<select><option>{}</option></select>
<textarea>{}</textarea>
<footer class="footer site-footer" id="footer"><div><p>{}</p></div><ul><li>{}</li></ul></footer>
<div class="footer bottom"><div class="copyright legal"><p>{}</p></div><div class="links"><ul><li>{}</li></ul></div></div>
<div class="pagination pager"><ul><li>{}</li></ul></div>
<div class="navigation nav-links">{}</div>
""".strip().splitlines()

# How the main text itself is laid out.
CONTENT = """
<h1>{}</h1><p>{}</p><p>{}</p>
<header><h1>{}</h1></header><div class="content"><p>{}</p><p>{}</p></div>
<header class="entry-header"><h1 class="title">{}</h1></header><div class="entry-content"><h2>{}</h2><p>{}</p></div>
<div class="post"><h1 class="post-title">{}</h1><div class="post-body text"><h2>{}</h2><p>{}</p><ul><li>{}</li><li>{}</li></ul></div></div>
<div class="article-body story" id="content"><p>{}</p><blockquote><p>{}</p></blockquote><ol><li><p>{}</p></li></ol></div>
<h1>{}</h1><section><h2>{}</h2><p>{}</p></section><section><h3>{}</h3><div>{}</div></section>
<div><h1>{}</h1><p>{}</p><p>{}</p></div>
<div><div><h1>{}</h1><h2>{}</h2><p>{}</p></div></div>
<h1>{}</h1><div>{}</div><div><div>{}</div></div>
<h1>{}</h1><p>{}</p><table><thead><tr><th>{}</th></tr></thead><tbody><tr><td>{}</td></tr></tbody></table>
<p>{}</p><pre>{}</pre><figure><figcaption>{}</figcaption></figure><dl><dt>{}</dt><dd>{}</dd></dl>
<ul><li>{}</li><li>{}</li></ul><h4>{}</h4><p>{}</p><details><summary>{}</summary><p>{}</p></details>
{}
""".strip().splitlines()


def labelled_pages() -> list[str]:
    """One page for each layout of the main text, all surroundings around it."""
    half = len(BESIDE) // 2
    pages = ("".join(["<html><head><title>{}</title></head><body>", *BESIDE[:half], "<article>", own, "</article>", *BESIDE[half:], "</body></html>"]) for own in CONTENT)
    return [page.replace("{}", "some words of text") for page in pages]
