"""Pages whose main text is labelled, to learn the weights of ``main_text`` from.

All pages are made up, after common layouts. ``data-label`` says what an element
holds, up to the next label inside it: ``main`` for the article's text, ``other`` for the rest.
"""

SHORT = "one two three four five six seven eight nine ten"
LONG = " ".join([SHORT] * 4)
LINKS = '<ul><li><a href="/a">one</a></li><li><a href="/b">two</a></li><li><a href="/c">three</a></li></ul>'

NEWS = f"""
<html><head><title>{SHORT}</title></head><body data-label="other">
<div class="cookie-consent banner" role="dialog">{SHORT}<button class="accept">one</button></div>
<header class="site-header masthead"><a href="/">one</a><nav class="main-nav">{LINKS}</nav></header>
<div class="breadcrumbs"><a href="/a">one</a> <a href="/b">two</a></div>
<div class="ad leaderboard-ad" id="google-ads-slot">{SHORT}</div>
<main class="site-main top-story"><article class="story" data-label="main"><h1>{SHORT}</h1>
<p>{LONG} <a href="/d">one</a></p><figure><figcaption>{SHORT}</figcaption></figure><h2>one two</h2><p>{LONG}</p>
<div data-label="other" class="advertisement sponsored">{SHORT}</div><p>{LONG}</p><blockquote>{SHORT}</blockquote>
<form data-label="other" class="newsletter-signup subscribe">{SHORT}<label>one</label><button>two</button></form>
<p>{LONG}</p></article></main>
<aside class="sidebar"><section class="trending most-popular"><h3>one</h3>{LINKS}</section></aside>
<section class="related recommended"><h3>one two</h3>{LINKS}</section>
<footer class="site-footer"><p>{SHORT}</p>{LINKS}<small class="copyright">one</small></footer></body></html>
"""

BLOG = f"""
<html><body data-label="other"><div id="header" class="header">one two</div><div class="menu navigation">{LINKS}</div>
<div class="content-list" id="content"><div class="post entry text" data-label="main"><h1>one two</h1><p>{LONG}</p><p>{LONG}</p>
<ul><li>{SHORT}</li><li>{SHORT}</li></ul><pre>{LONG}</pre><p>{LONG}</p><section class="page-main"><p>{LONG}</p></section></div>
<div class="social-share sharing"><a href="/d">one</a><a href="/e">two</a></div><div class="tags">{LINKS}</div>
<div id="comments" class="comments responses"><h3>one</h3><div class="comment"><p>{LONG}</p></div>
<article class="comment reply"><p>{LONG}</p></article></div></div>
<div id="sidebar"><div class="widget">{SHORT}</div><div class="widget promo">{SHORT}</div></div>
<div class="footer" id="footer">{SHORT}</div></body></html>
"""

MAGAZINE = f"""
<html><body data-label="other"><nav class="navbar">{LINKS}</nav><div class="alert notice">{SHORT}</div>
<div class="modal popup overlay"><div class="login">{SHORT}</div></div>
<div class="site-content body" data-label="main"><h1>{SHORT}</h1><p>{LONG}</p><p>{LONG}</p>
<div class="box fact-box"><h3>one two</h3><p>{LONG}</p></div><table><tr><td>{SHORT}</td><td>{SHORT}</td></tr></table><p>{LONG}</p></div>
<div class="tracking sponsor-box">{SHORT}</div><div class="promotion advert ads">{SHORT}</div><div class="adsense affiliate">one two</div>
<div class="discussion disqus"><p>{LONG}</p></div><div class="gdpr privacy-notice">{SHORT}</div></body></html>
"""

PLAIN = f"""
<html><body data-label="other">{LINKS}<div data-label="main"><p>{LONG}</p><p>{LONG}</p><p>{SHORT}</p></div>
<table><tr><td><a href="/c">one</a></td><td><a href="/d">two</a></td></tr></table></body></html>
"""

LABELLED_PAGES = (NEWS, BLOG, MAGAZINE, PLAIN)
