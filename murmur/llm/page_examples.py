"""Small web pages, made up for this purpose, with their main blocks marked by hand."""

LABELLED_PAGES = [
    ("""<html><head><title>Tides</title></head><body><ul><li><a href="/">Home</a></li><li><a href="/sea">Sea</a></li>
<li><a href="/sky">Sky</a></li></ul><div><h1>How tides work</h1><p>The moon pulls the water of the sea towards it.</p>
<p>The <b>sun</b> adds to this <a href="/pull">pull</a> twice a month.<br>Then tides are high.</p></div>
<table><tr><td><a href="/a">Older</a></td><td><a href="/b">Newer</a></td></tr></table><p>&copy; Sea Club</p></body></html>""",
     ["How tides work", "The moon pulls the water of the sea towards it.",
      "The sun adds to this pull twice a month. Then tides are high."]),
    ("""<body><div><a href="/in">Log in</a> <a href="/up">Register</a></div><div><span>Menu</span><ul><li><a href="/1">Bread</a>
</li><li><a href="/2">Soup</a></li></ul></div><h2>Rye bread</h2><p>Mix the flour with warm water and leave it for a night.</p>
<blockquote><p>Patience makes the crust.</p></blockquote><p>Bake it for an hour.</p><div><a href="/n">Next</a></div>
<div><img src="x.png"><span>Buy a mixer</span></div></body>""",
     ["Rye bread", "Mix the flour with warm water and leave it for a night.", "Patience makes the crust.",
      "Bake it for an hour."]),
    ("""<body><nav><ul><li><a href="/">Start</a></li><li><a href="/map">Map</a></li></ul></nav><article><h1>The old mill</h1>
<p>The mill was built by the river in a dry summer.</p><h2>Today</h2><p>It is a small museum with a <em>shop</em>.</p></article>
<footer><p>Contact us</p><ul><li><a href="/c">Press</a></li></ul></footer></body>""",
     ["The old mill", "The mill was built by the river in a dry summer.", "Today", "It is a small museum with a shop."]),
]
