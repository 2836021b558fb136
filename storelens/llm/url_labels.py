"""A small table of labelled addresses, from which the URL filter learns by default.

All addresses are made up. Blocked ones show how sites for gambling, pills, adult content, advertising, link
farms and fraud name their hosts and pages; allowed ones show ordinary sites.
"""

BLOCKED = """
http://casino-royale.example/en/12
https://www.grand-casino.example/de/bonus.html
https://online-casinos.example/fr/77
http://m.casinoclub.example/slots/free-spins
https://jackpot-slots.example/es/4
https://blog.poker-winner.example/en/810
https://win-big-money.example/play
https://bets-online.example/en/33.html
http://www.freebet.example/fr/football-odds
https://sportsbetting.example/de/901
https://best-bets.example/es/18
http://free-spins.example/en/5
https://lotto-win.example/de/120
https://cheap-viagra.example/buy
http://www.cheap-meds.example/en/44
https://pills-online.example/fr/9
https://blog.diet-pills.example/es/661.html
http://discount-pharmacy.example/order/pills
https://cialis-cheap.example/de/21
https://m.weight-loss-pill.example/en/3
https://adult-videos.example/en/70
http://www.adult-chat.example/de/15
https://adultx.example/fr/502
https://free-porn.example/es/8
https://m.porn-tube.example/watch
http://xxx-cams.example/en/19.html
https://hot-sex.example/de/6
https://sexy-singles.example/fr/chat
https://escort-girls.example/es/41
https://x-rated.example/en/230
https://ads-server.example/click
http://ads.banner-network.example/en/7
https://ad-tracker.example/pixel.gif
https://www.tracking-pixel.example/de/38
https://track-clicks.example/fr/2
https://popup-ads.example/es/53
http://m.adserver.example/banner
https://click-track.example/en/640
https://affiliate-ads.example/de/11.html
https://spam-links.example/en/1
http://www.link-farm.example/de/999
https://linkfarm.example/fr/4
https://blog.spammy-seo.example/es/83
https://buy-backlinks.example/en/seo
http://content-farm.example/de/300
https://article-spam.example/fr/64
https://click-farm.example/es/17
https://free-iphone-winner.example/claim
http://www.get-rich-quick.example/en/28
https://fast-payday-loans.example/de/apply
https://crypto-doubler.example/fr/invest
https://m.free-gift-cards.example/es/win
http://replica-watches.example/en/75
https://cheap-rolex.example/de/buy
https://account-verify-login.example/secure
https://free-download-crack.example/en/keygen
https://warez-crack.example/fr/31
https://cheap-essays.example/es/order
https://casino-bonus.example/en/slots
http://www.royal-slots.example/fr/jackpot
https://poker-casino.example/de/play
https://betting-tips.example/es/odds
https://m.bet-winner.example/en/bonus
https://online-pills.example/de/order
http://cheap-pharmacy.example/fr/viagra
https://www.buy-meds-online.example/es/pills
https://xxx-videos.example/de/watch
http://sex-chat.example/en/cams
https://www.porn-adult.example/fr/free
https://ads-click.example/en/pixel
https://m.banner-ads.example/de/track
http://tracker-ads.example/es/click
https://www.seo-spam.example/fr/backlinks
https://spam-blog.example/de/links
https://free-backlinks.example/en/farm
http://loans-fast-cash.example/es/apply
https://win-free-prizes.example/fr/claim
https://www.crack-keygen.example/de/download
"""

ALLOWED = """
https://www.northern-museum.example/en/12
https://citylibrary.example/de/opening-hours.html
http://blog.weatherstation.example/fr/77
https://theatre-house.example/es/4
https://m.riverside-school.example/en/810
http://www.hillcrest.example/about
https://stationery.example/en/33.html
https://the-other-garden.example/fr/roses
https://blog.northcoast.example/de/901
http://bridgework.example/es/18
https://www.institution.example/en/5
https://national-archive.example/de/120
https://history.example/read
http://m.therapycentre.example/en/44
https://www.motherhood.example/fr/9
https://educational.example/es/661.html
http://blog.gathering.example/notes/summer
https://ionisation.example/de/21
https://threshold.example/en/3
https://www.stonework.example/en/70
https://lakeside-trail.example/de/15
http://mountain-hut.example/fr/502
https://blog.oldtown.example/es/8
https://observatory.example/watch
https://m.earthscience.example/en/19.html
http://www.bakery-lane.example/de/6
https://choir.example/fr/concerts
https://village-news.example/es/41
https://regional-rail.example/en/230
https://www.timetable.example/search
http://blog.harbour.example/en/7
https://physics-notes.example/lecture.gif
https://botany.example/de/38
https://m.orchestra.example/fr/2
http://www.translation.example/es/53
https://football-club.example/table
https://thirteen.example/en/640
https://blog.chess-circle.example/de/11.html
https://hospital.example/en/1
http://www.university.example/de/999
https://m.seminar.example/fr/4
https://cookbook.example/es/83
https://blog.knitting.example/en/patterns
http://astronomy.example/de/300
https://www.cathedral.example/fr/64
https://film-festival.example/es/17
https://parish.example/calendar
http://m.geology.example/en/28
https://town-hall.example/de/permits
https://blog.philosophy.example/fr/essays
https://repair-cafe.example/es/join
http://www.bicycle-shop.example/en/75
https://bookshop.example/de/new
https://statistics-office.example/data
https://open-source-tools.example/en/docs
https://blog.painting.example/fr/31
https://www.language-course.example/es/lessons
https://thonet-chairs.example/en/510
http://blog.thirdhand.example/de/66.html
https://www.tonality.example/fr/208
https://teahouse.example/es/90
https://m.wetlands.example/en/417
http://northwind.example/de/254
https://interstate.example/fr/35
https://blog.shoreline.example/es/782
https://www.entrance.example/en/608.html
http://heather.example/de/519
https://anthology.example/fr/163
https://m.lyrical.example/es/978
https://www.reading-room.example/en/455
https://habitat.example/en/61
https://www.thatched-cottage.example/de/18
https://blog.chateau.example/fr/350
http://what-to-read.example/es/72
https://www.city-museum.example/fr/tickets
http://school-library.example/de/books
https://garden-club.example/en/members
https://m.weather-map.example/es/rain
https://national-theatre.example/fr/programme
http://www.health-service.example/en/clinics
https://blog.sea-birds.example/de/photos
https://art-history.example/es/painting
https://www.music-school.example/en/lessons
https://science-news.example/fr/physics
"""


def url_labels() -> list[tuple[str, int]]:
    """Rows of ``url`` and ``label``, which is 1 for addresses to block."""
    return [(url, 1) for url in BLOCKED.split()] + [(url, 0) for url in ALLOWED.split()]
