"""A starting set of labelled URLs for the URL filter, to be replaced or extended by labels of
one's own. The addresses are made up from the words that unwanted and harmless hosts go by."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

BLOCKED = """
casino-royal online-casino casino.games poker-win bet-now sports-bets free-bets bets24 lucky-win jackpot-win
pills-shop cheap-pills cheap-meds buy-viagra pharmacy-cheap adult-video adult-chat xxx-tube porn-x adult-x
ads-server ads.click track-ads click-track tracker banner-ads spam-links spam-blog link-farm seo-farm
cheap-loans fast-loans free-money win-prize free-download cheap-watches hot-singles crack-farm
"""

ALLOWED = """
www.library news.today blog.gardening docs.python wiki.history university weather recipes forum.cycling museum
m.travel school science.journal blog.thoughts www.theatre music.archive maps the-times hospital www.charity
nature.photos cooking.blog research.institute trains city.council books.review help.desk kitchen m.radio
other.things this.then the.other north.shore blog.another them.there mother weather.north with.others
"""


def labelled_urls(spark: SparkSession) -> DataFrame:
    """(url, blocked): each host with several endings and the paths that all kinds of pages have."""
    rows = [
        (f"https://{host}.example.{end}{path}", blocked)
        for blocked, hosts in ((1, BLOCKED), (0, ALLOWED))
        for host in hosts.split()
        for end, path in (("com", "/en/12"), ("net", "/fr/305.html"), ("org", "/de/7/"), ("net", "/es/48?page=2"))
    ]
    return spark.createDataFrame(rows, "url string, blocked int")
