"""A small table of labelled urls, from which the url filter learns.

The sites are made up, but named as such sites usually are. Both lists use the
same endings, subdomains and paths, so that only the names tell them apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Gambling, pills, adult content, advertising and link farms.
UNWANTED = """
    casino-bonus online-casino casino-royal win-casino poker-night free-poker slots-online free-slots best-bets sport-bets
    bets-and-odds lucky-win jackpot-win cheap-viagra pills-online cheap-pharmacy diet-pills weight-loss-pills adult-video
    adult-chat free-adult xxx-video porn-tube sex-cams hot-cams ads-server ad-click ads-network click-track track-pixel
    tracker-ads banner-ads popup-ads spam-links link-farm seo-spam backlink-farm free-money quick-loans payday-loans
    cheap-replica replica-watches free-ringtones free-download-crack warez-keys crypto-doubler win-a-prize
""".split()
#: Everything else that people publish.
WANTED = """
    city-library national-museum daily-news evening-post weather-report open-university physics-notes history-archive
    mountain-club garden-diary cooking-at-home train-times public-health school-board film-review music-teacher
    chess-club bird-watch river-walks old-maps law-journal code-forum data-handbook linux-help language-course
    children-books local-theatre farm-market energy-agency water-works town-hall art-gallery science-fair
    travel-stories bicycle-repair space-mission animal-rescue poetry-corner wiki encyclopedia dictionary newspaper
    parliament observatory laboratory hospital university academy institute orchestra festival community magazine
    ministry translation mathematics philosophy engineering architecture photography astronomy biology chemistry
    standard-terms river-authority north-shore winter-garden stone-bridge harbour-master green-valley little-theatre
""".split()
ENDINGS = ("com", "net", "org")
SUBDOMAINS = ("", "www.", "blog.", "m.")
PATHS = ("/", "/en/12", "/fr/305", "/de/48?page=2", "/es/7", "/about", "/2018/03/notes.html")


def labelled_urls(spark: SparkSession) -> DataFrame:
    """``url`` and ``verdict`` (``allow`` or ``block``), a few urls for each site."""
    rows = []
    for verdict, names in (("block", UNWANTED), ("allow", WANTED)):
        for i, name in enumerate(names):
            for j in range(3):
                site = f"{SUBDOMAINS[(i + j) % 4]}{name}.example.{ENDINGS[(i + j) % 3]}"
                rows.append((f"http://{site}{PATHS[(i + 3 * j) % 7]}", verdict))
    return spark.createDataFrame(rows, "url string, verdict string")
