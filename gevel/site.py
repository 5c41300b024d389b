"""Constants for the listing site: URLs, CSS selectors and page titles."""

HOST = "https://www.huizen.example"
LISTING_PREFIX = "/detail/"

# Extracts the city from a listing URL. Older URLs have 'verkocht/' (sold) before the city.
CITY_URL_PATTERN = "/detail/koop/(?:verkocht/)?([^/]+)"

# Search URL template (area slug, page number) for sold homes in one area, and the number of pages the site serves.
SEARCH_PATH = (
    '/zoeken/koop/?selected_area=["%s"]&availability=["unavailable"]&search_result=%d'
)
RESULT_PAGES = 166

# Search URL template for multiple areas (quoted slugs, page number), and the areas that a crawler searches by default.
MULTI_AREA_SEARCH_PATH = (
    '/zoeken/koop?selected_area=[%s]&availability=["unavailable"]&search_result=%d'
)
DEFAULT_AREAS = (
    "tilburg",
    "amsterdam",
    "rotterdam",
    "den-haag",
    "utrecht",
    "eindhoven",
    "groningen",
)

# Rate limit: the minimum delay between two requests from the same worker.
MIN_PAUSE_SECONDS = 5

# Title phrases of the captcha and outage pages, and the HTTP statuses that are monitored.
CAPTCHA_TITLE = "Je bent bijna op de pagina die"
OUTAGE_TITLE = "Storing"
MONITORED_STATUSES = (200, 403, 429)
BLOCKED_STATUSES = (403, 429)

# CSS selectors of the result links on a search page, and of the header, sale history and features of a listing page.
RESULT_LINKS_SELECTOR = "div.flex.flex-col.gap-3.mt-4 a"
HEADER_FIELD_SELECTORS = {
    "Titel": "div#about h1 span",
    "Postcode": "div#about span.text-neutral-40",
    "Buurt": "div#about a.ml-2.text-secondary-70",
}
HISTORY_ENTRIES_SELECTOR = "section.mt-6.border-b.border-neutral-20 dl div"
FEATURE_LISTS_SELECTOR = "section#features div dl"
