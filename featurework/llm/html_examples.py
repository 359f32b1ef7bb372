"""Small labelled web pages for the main-text classifier; all of them are made up.

Text under an element with the attribute ``data-main`` is main text, any other text is
not.  The attribute serves as the label only; it is never a feature.
"""

PAGES = [
    """<html><head><title>Harvest</title></head><body><header><a href="/">The Valley Post</a>
    <p>Independent since 1921</p></header><nav><ul><li><a href="/a">News</a></li><li><a href="/b">Sport
    </a></li><li><a href="/c">Weather and traffic</a></li></ul></nav><article data-main><h1>Early harvest
    surprises growers</h1><p>Apple growers in the upper valley began picking two weeks earlier than usual,
    after a warm spring and a dry June.</p><p>Few complained.</p><p>The cooperative expects a record crop,
    and has <a href="/d">hired forty more pickers</a> to bring it in before the first storms of autumn.</p>
    </article><aside><h3>Most read</h3><p><a href="/e">Bridge closed until Friday</a></p><p>Our editors
    choose these stories every morning from what readers in the valley liked best.</p></aside><footer>
    <p>Copyright The Valley Post. All rights reserved. Reproduction only with written permission.</p>
    </footer></body></html>""",
    """<body><div class="cookie-notice"><p>We use cookies to measure how visitors use this site and to
    improve it. You can change your choice at any time.</p><button>Accept</button></div><div class="menu">
    <a href="/">Home</a> <a href="/x">Guides</a></div><div class="content"><h1 data-main>Sharpening a
    chisel</h1><p data-main>Start on the coarse stone and keep the bevel flat against it. Ten slow strokes
    are better than fifty quick ones, because the edge stays cool and square.</p><p data-main>Then turn to
    the fine stone.</p><p data-main>Finish on leather with a little paste, drawing the blade backwards until
    the scratches are gone and the edge catches a hair.</p></div><div class="comments"><h2>Comments</h2>
    <p>Thanks, this worked for me on an old set I had found in the shed last summer, they cut again.</p>
    <p>Great!</p></div><form><p>Leave a reply. Your address will not be published.</p></form></body>""",
    """<body><h1 data-main>Minutes of the spring meeting</h1><p data-main>The chair opened the meeting at
    seven and welcomed eleven members. The minutes of the last meeting were read and approved without
    changes.</p><p data-main>The treasurer reported a small surplus and proposed to repair the boathouse roof
    before winter, which was agreed by all present.</p><p data-main>The meeting closed at nine.</p>
    <p><a href="/1">Back</a> <a href="/2">Index</a> <a href="/3">Next</a></p></body>""",
    """<body><table><tr><td><a href="/">Start</a></td><td><a href="/p">Products</a></td><td><a href="/k">
    Contact</a></td></tr></table><div id="ad-top"><p>Save up to forty percent on garden furniture this week
    only, while stocks last.</p></div><main data-main><h2>How tides work</h2><p>The moon pulls on the near side
    of the earth more strongly than on the far side. The difference stretches the oceans into two bulges, and
    the turning earth carries every coast through both.</p><ul><li>Spring tides come at new and full moon.
    </li><li>Neap tides come between.</li></ul><blockquote>Time and tide wait for no man.</blockquote></main>
    <div class="newsletter signup"><p>Get our letter every Sunday. No spam.</p></div><div class="related">
    <p><a href="/r">Why the sea is salt</a></p><p><a href="/s">Waves explained</a></p></div></body>""",
    """<body><div class="sidebar"><p>About the author: Jo has written about mountains for twenty years and
    lives near the lakes with two dogs.</p></div><article data-main><p>We left the hut before dawn.</p><p>By
    noon the cloud had come down and the ridge was gone, so we turned back along the stream, as the warden had
    told us to do if the weather broke.</p><p>Cold.</p><h3>The second day</h3><p>It rained.</p></article>
    <section class="comments"><article><p>I walked the same ridge last year and had exactly the same luck with
    the weather, it is worth a second try in May.</p></article></section><div class="share"><a href="/f">Share
    </a></div></body>""",
    """<body><p><a href="/">Home</a> | <a href="/n">News</a> | <a href="/m">Markets</a></p><div><p data-main>
    Prices for copper rose for the third week in a row, as two large mines remained closed and stocks in the
    main ports fell to their lowest since the winter.</p><p data-main>Traders expect little relief. New supply
    from the southern mines will not reach the market before the end of next year, according to the survey
    published on Monday.</p></div><p><a href="/t">Terms</a> <a href="/u">Privacy</a></p><p>Copyright</p></body>""",
    """<body><nav>You are here: <a href="/">Home</a> and then recipes for the cold season</nav><article data-main>
    <header><h1>Leek soup</h1></header><p>Wash four leeks.</p><p>Cut them into rings and cook them gently in
    butter until they are soft, which takes about a quarter of an hour.</p><p>See <a href="/stock">our guide to
    making stock</a></p></article><div class="ad">A short word from the people who pay for this page.</div>
    <footer>Soup club. Printed on recycled electrons in a small town by the river every week.</footer></body>""",
    """<p data-main>The old mill stands at the end of the lane.</p><p data-main>Nobody has ground corn there since the
    war, but the wheel still turns when the river is high.</p>""",
    """<p data-main>Only a line.</p>""",
    """<div data-main>A page may be nothing but text without any further elements in it.</div>""",
    """<body><p><a href="/">All letters</a></p><p data-main>Dear reader,</p><p data-main>the library will stay closed on
    Monday while the heating is repaired.</p><p data-main>Thank you.</p></body>""",
    """<body><ul><li><a href="/">Home</a></li><li><a href="/q">Questions</a></li></ul><article data-main><h1>Ferry</h1>
    <p>The ferry leaves at six.</p><p>Bring <a href="/w">warm clothes</a></p><p>Go.</p></article></body>""",
    """<body><article data-main><h2>Notes</h2><p><a href="/source">The full report of the survey</a></p><p>It has forty
    pages.</p><p>Read it.</p></article><p><a href="/next">Next page</a></p></body>""",
    """<body><p><a href="/">One</a></p><p><a href="/2">Two</a></p><p><a href="/3">Three more stories</a></p></body>""",
    """<body><p data-main>Was the bridge safe when the council opened it to heavy lorries in the spring of that year?</p>
    <p data-main>No.</p><p data-main>Three engineers had warned the council in writing that the northern pier was moving, and
    nobody had answered their letters.</p><p data-main>Why?</p><p data-main>The clerk who should have passed them on was ill, and
    his desk stayed as it was for most of the summer.</p><p><a href="/1">Bridge to close for the whole winter</a></p>
    <p><a href="/2">Council to answer for repairs that were paid for but never made</a></p><p><a href="/3">Lorries must take the long way</a></p></body>""",
    """<body><div><p data-main>The seed bank opened its doors to visitors for the first time since it was built into the hill.</p>
    <p data-main><a href="/s">A map of seed banks</a></p><p data-main>Most of the jars hold grain that no
    farmer has sown for a hundred years, and some of it still grows.</p></div><h3>More stories</h3><ul><li><a href="/4">Rye returns
    to the high fields after an absence of forty years</a></li><li><a href="/5">What the old millers knew about flour</a></li><li><a href="/6">A cold spring delays
    sowing again and the farmers of the valley blame the wind</a></li></ul></body>""",
    """<body><article data-main><p>The lake froze early and the skaters came out on the first Sunday of the month.</p></article>
    <ul><li><a href="/7">Where to skate on safe natural ice this week and next</a></li><li><a href="/8">How thick the ice has to be for a horse and cart</a></li></ul>
    <p>Advertisement</p><p><a href="/9">Older</a></p></body>""",
    """<body><ul><li><a href="/">Home</a></li><li><a href="/v">Visit the museum with your school</a></li><li><a href="/h">House
    rules for visitors and their dogs</a></li></ul><p data-main>The museum keeps four thousand clocks, of which about three hundred
    are wound every Monday morning before the doors open.</p><p data-main>The oldest has one hand.</p></body>""",
    """<body><p><a href="/b">Back to all reports of this year</a></p><p data-main>Rain fell on twenty days of the month, and the river
    stood a hand below the wall for most of them.</p><p data-main>Nobody was hurt.</p></body>""",
]
