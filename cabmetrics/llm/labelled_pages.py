"""Small labelled pages on which the main-text model is trained.

They are made up.  ``*`` after a tag's name marks an element whose text belongs
to the article; all it holds does too, unless marked ``-``.  Numbers in braces
stand for that many filler words.
"""

LABELLED_PAGES = (
    """<nav><ul><li><a>{1}</a></li><li><a>{2}</a></li><li><a>{1}</a></li></ul></nav><div class="ad">{9}</div>
    <article*><h1>{8}</h1><p>{60}</p><p>{35}<a>{2}</a>{20}</p><h2>{4}</h2><ul><li>{12}</li><li>{9}</li></ul><p>{5}</p></article><footer>{8}</footer>""",
    """<header><div class="logo"><a>{1}</a></div><form class="search">{2}</form></header><div class="sidebar"><h3>{2}</h3><p>{14}</p><ul><li><a>{3}</a></li></ul></div>
    <main*><h1>{7}</h1><p>{45}</p><blockquote>{22}</blockquote><table><tr><td>{2}</td><td>{3}</td></tr></table><p>{30}</p>
    <section- class="comments" id="comments"><h3>{1}</h3><div class="comment"><p>{18}</p></div><div class="comment"><p>{30}</p></div></section></main><footer><p>{12}</p></footer>""",
    """<div id="header" class="site-header"><a>{2}</a></div><div class="menu"><a>{1}</a><a>{1}</a></div><div class="cookie-notice banner"><p>{25}</p><button>{1}</button></div>
    <div id="content" class="post"*><h1>{9}</h1><div class="entry-content text"><p>{70}</p><p>{40}</p><p>{3}</p></div><div- class="share social"><a>{1}</a><a>{1}</a></div></div>
    <div id="footer"><p>{10}</p><a>{2}</a></div>""",
    """<div class="top-bar notice">{8}</div><div class="page"><div class="main-content body"*><h2>{6}</h2><p>{33}</p><div- class="advert sponsored"><p>{20}</p></div><pre>{15}</pre><p>{28}</p></div>
    <aside><h4>{2}</h4><p>{22}</p><a>{4}</a></aside><div class="related"><h3>{2}</h3><a>{7}</a><a>{8}</a></div></div><div class="newsletter subscribe"><p>{15}</p><form>{2}</form></div>""",
    """<ul class="nav breadcrumb"><li><a>{1}</a></li><li><a>{2}</a></li></ul><section class="article story"*><h1>{10}</h1><p>{50}</p><figure><figcaption>{8}</figcaption></figure><p>{6}</p><ol><li>{11}</li><li>{14}</li></ol></section>
    <div class="comment-list replies"><p>{16}</p><p>{40}</p></div><div class="pagination"><a>{1}</a></div><div class="copyright legal">{9}</div>""",
    """<div class="promo ads"><p>{12}</p><a>{3}</a></div><article*><header><h1>{7}</h1><p>{12}</p></header><p>{44}</p><dl><dt>{2}</dt><dd>{13}</dd></dl><footer- class="author tags"><a>{2}</a></footer></article>
    <section class="discussion"><article- class="comment"><p>{25}</p></article><article- class="comment reply"><p>{12}</p></article></section><nav><a>{1}</a></nav>""",
    """<div class="login form"><p>{6}</p></div><div class="consent gdpr popup modal"><p>{40}</p></div><main*><p>{80}</p><h3>{5}</h3><p>{25}</p><aside->{30}</aside><p>{48}</p></main><div class="disclaimer">{22}</div>""",
    """<header><h1>{3}</h1><nav><a>{1}</a><a>{1}</a></nav></header><article*><h1>{5}</h1><p>{4}</p><p>{3}</p><div><p>{18}</p></div><div>{25}</div></article><div class="ad">{14}</div><footer><p>{20}</p></footer>""",
    """<nav><ul><li><a>{1}</a></li><li><a>{1}</a></li></ul></nav><div class="ad">{12}</div><article*><h1>{3}</h1><p>{3}</p></article><footer>{14}</footer>""",
    """<nav><ul><li><a>{1}</a></li></ul></nav><div class="ad">{25}</div><article*><h1>{5}</h1><p>{5}</p><p>{4}</p><p>{2}</p></article><footer>{30}</footer>""",
    """<div class="navbar"><a>{1}</a> {1}</div><div class="wrapper"><div class="article-body"*><h2>{2}</h2><p>{17}</p><p>{1}</p><div- class="comments"><p>{15}</p></div></div>
    <div class="sidebar"><p>{4}</p><p>{30}</p></div></div><form><label>{1}</label></form><footer>{2}</footer>""",
    """<div class="container"><div class="row"><div class="post-content"*><h1>{6}</h1><p>{25}</p><p>{8}</p><ul><li>{4}</li><li>{3}</li></ul></div><div class="widget-area sidebar"><h3>{2}</h3><p>{12}</p></div></div></div>""",
    """<div class="wrapper"><div class="nav-menu"><ul><li>{1}</li><li>{1}</li></ul></div><div class="story-text article"*><p>{30}</p><p>{12}</p><p>{2}</p></div><div class="footer"><p>{9}</p></div></div>""",
    """<div class="page-header"><p>{6}</p></div><div class="content article-content" role="main"*><h1>{4}</h1><div><p>{12}</p></div><div><p>{40}</p></div></div><div class="alert notice"><p>{18}</p></div>
    <div id="disqus" class="user-comments"><h3>{2}</h3><div class="comment-body"><p>{20}</p></div><div class="comment-body"><p>{6}</p></div></div>""",
    """<div class="container"><section class="hero banner promo"><h2>{4}</h2><p>{12}</p></section><main*><h1>{3}</h1><p>{9}</p><p>{22}</p></main><section class="comments"><p>{40}</p></section><div class="related-links"><p>{9}</p></div></div>""",
    """<article class="entry"*><h1>{7}</h1><p>{1}</p><p>{90}</p><p>{2}</p><nav- class="toc menu"><a>{2}</a></nav></article><section class="reader-comments"><ul><li>{22}</li><li>{9}</li></ul></section>""",
    """<nav><ul><li><a>{1}</a></li><li><a>{1}</a></li></ul></nav><article*><h1>{5}</h1><p>{40}</p><h2>{1}</h2><ol><li><a>{7}</a></li><li><a>{4}</a></li><li><a>{2}</a></li><li><a>{9}</a></li></ol></article><footer>{6}</footer>""",
    """<div class="menu"><ul><li><a>{1}</a></li></ul></div><div class="post-content"*><h1>{4}</h1><p>{50}</p><h2>{1}</h2><ul class="references sources"><li><a>{8}</a></li><li><a>{3}</a></li><li><a>{5}</a></li></ul>
    <ul- class="related share"><li><a>{4}</a></li></ul></div><div class="footer"><a>{1}</a></div>""",
    """<main*><h1>{6}</h1><p>{30}</p><ul><li><a>{6}</a></li><li><a>{2}</a></li><li><a>{1}</a></li></ul><p>{20}</p></main><aside><ul><li><a>{4}</a></li></ul></aside>""",
    """<nav><a>{1}</a></nav><article*><h1>{5}</h1><p>{35}</p><h2>{1}</h2><ul><li><a>{2}</a></li></ul><p>{25}</p><ul><li><a>{3}</a></li></ul><p>{12}</p><ul><li><a>{2}</a></li></ul><ul><li><a>{6}</a></li><li><a>{2}</a></li></ul><h2>{2}</h2><ul><li><a>{4}</a></li><li><a>{9}</a></li></ul>
    <h2>{1}</h2><ul><li><a>{8}</a></li><li><a>{7}</a></li><li><a>{5}</a></li><li><a>{9}</a></li></ul></article><footer><a>{1}</a></footer>""",
)
