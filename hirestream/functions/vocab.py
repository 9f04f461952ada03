"""Word lists and fixed values the extraction and normalisation rules depend on.

Every list here is a default: operators take the list as a parameter, so a
deployment can pass its own.  Values are kept exactly as the original scraper
used them (including repeats and order), because tag order and the
"first match wins" rules depend on that order.

The city list, both skill dictionaries, the expiry phrases and the card
selectors come from an MIT-licensed job scraper
(Copyright (c) its authors; permission is granted to use, copy, modify and
distribute under the MIT License terms, provided this notice is kept).
"""

from __future__ import annotations

# Romanian places accepted by the location whitelist, 63 spellings with and
# without diacritics, in their original order.
ROMANIAN_CITIES: tuple[str, ...] = (
    "Bucharest", "București", "Cluj-Napoca", "Cluj Napoca",
    "Timișoara", "Timisoara", "Iași", "Iasi", "Brașov", "Brasov",
    "Constanța", "Constanta", "Craiova", "Bacău", "Sibiu",
    "Târgu Mureș", "Targu Mures", "Oradea", "Baia Mare", "Satu Mare",
    "Ploiești", "Ploiesti", "Pitești", "Pitesti", "Arad", "Galați", "Galati",
    "Brăila", "Braila", "Drobeta-Turnu Severin", "Râmnicu Vâlcea", "Ramnicu Valcea",
    "Buzău", "Buzau", "Botoșani", "Botosani", "Zalău", "Zalau", "Hunedoara", "Deva",
    "Suceava", "Bistrița", "Bistrita", "Tulcea", "Călărași", "Calarasi",
    "Giurgiu", "Alba Iulia", "Slatina", "Piatra Neamț", "Piatra Neamt", "Roman",
    "Dumbrăvița", "Dumbravita", "Voluntari", "Popești-Leordeni", "Popesti-Leordeni",
    "Chitila", "Mogoșoaia", "Mogosoaia", "Otopeni", "Făgăraș", "Fagaras",
)

# The country name that replaces unknown places, and its accepted spellings.
COUNTRY = "România"
COUNTRY_SPELLINGS: tuple[str, ...] = ("romania", "românia")

# Skill dictionary of the applicant-tracking source: 131 entries, 126
# distinct, in original order (tags come out in this order).
ATS_KEYWORDS: tuple[str, ...] = (
    "python", "java", "javascript", "js", "typescript", "c++", "c#", "ruby", "go", "rust",
    "sql", "nosql", "mongodb", "postgresql", "mysql", "oracle", "redis", "elasticsearch",
    "react", "angular", "vue", "node", "nodejs", "nextjs", "express",
    "aws", "azure", "gcp", "docker", "kubernetes", "k8s", "terraform", "ansible",
    "git", "github", "gitlab", "jenkins", "ci/cd", "devops", "agile", "scrum",
    "machine learning", "ai", "data science", "deep learning", "tensorflow", "pytorch", "nlp",
    "html", "css", "sass", "less", "bootstrap", "tailwind",
    "rest", "api", "graphql", "microservices", "spring", "django", "flask", "fastapi",
    "power bi", "tableau", "excel", "statistics", "analytics", "etl", "data warehouse",
    "sap", "erp", "crm", "salesforce", "dynamics",
    "project management", "leadership", "team management", "communication",
    "english", "german", "french", "hungarian", "romanian",
    "supply chain", "logistics", "procurement", "planning", "forecasting",
    "finance", "accounting", "controlling", "audit",
    "marketing", "sales", "retail", "business development",
    "hr", "human resources", "recruitment", "training",
    "security", "compliance", "risk management",
    "bachelor", "master", "mba", "education",
    "internship", "trainee", "student", "junior", "senior",
    "planning", "forecast", "replenishment", "space planning",
    "investigation", "compliance", "security",
    "loyalty", "program", "marketing",
    "data analyst", "research", "insights",
    "hrbp", "compensation", "benefits",
    "space planning", "planogram", "category management",
)

# Skill dictionary of the job-board source: 35 entries in original order;
# the board keeps at most BOARD_TAG_CAP of them.
BOARD_KEYWORDS: tuple[str, ...] = (
    "python", "java", "javascript", "sql", "power bi", "excel",
    "sap", "erp", "project management", "leadership",
    "english", "romanian", "german", "hungarian",
    "supply chain", "logistics", "procurement",
    "finance", "accounting", "audit", "controlling",
    "marketing", "sales", "retail", "business development",
    "hr", "human resources", "recruitment",
    "data analyst", "analytics", "category management",
    "bachelor", "master", "negotiation", "communication",
)
BOARD_TAG_CAP = 15

# Tags of a posting are capped at this many.
TAG_CAP = 20

# Flag tags read from posting text, in the order they are appended.  Each
# flag is (tag, phrases that set it).
TEXT_FLAGS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("bachelor", ("bachelor",)),
    ("master", ("master",)),
    ("internship", ("internship",)),
    ("part-time", ("part-time", "part time")),
    ("remote", ("remote",)),
    ("hybrid", ("hybrid",)),
)

# Phrases that mark a checked posting page as expired (matched on the
# lower-cased body).
EXPIRY_PHRASES: tuple[str, ...] = (
    "sorry, this position is no longer available",
    "position is no longer available",
    "job is no longer available",
    "this vacancy is no longer available",
    "no longer accepting applications",
    "this position has been filled",
    "job expired",
)

# Markers that make a rendered applicant-tracking detail page count as
# expired (case-sensitive, on the visible text).
DETAIL_EXPIRED_MARKERS: tuple[str, ...] = ("no longer available", "404")

# Work-mode inference rules per source: ordered (mode, substrings) pairs on
# the lower-cased title; the first hit wins, else the fallback.
WORKMODE_RULES: dict[str, tuple[tuple[tuple[str, tuple[str, ...]], ...], str]] = {
    "ats": ((("remote", ("remote",)), ("on-site", ("on-site", "office"))), "hybrid"),
    "board": ((("remote", ("remote",)), ("hybrid", ("hybrid",))), "on-site"),
    "cards": ((("remote", ("remote",)), ("hybrid", ("hybrid", "mix"))), "on-site"),
}

# Free-text work modes of stored postings and board pages: ordered
# (mode, substrings) pairs; anything else non-empty is hybrid.
WORKMODE_NORMAL_RULES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("remote", ("remote",)),
    ("on-site", ("office", "site")),
)
WORKMODE_NORMAL_FALLBACK = "hybrid"
WORKMODES: tuple[str, ...] = ("remote", "on-site", "hybrid")

# Job statuses of the job model, and company statuses of the company model.
JOB_STATUSES: tuple[str, ...] = ("scraped", "tested", "verified", "published")
COMPANY_STATUSES: tuple[str, ...] = ("activ", "suspendat", "inactiv", "radiat")

# Default title of a posting without one, and of a posting's source.
UNKNOWN_TITLE = "Unknown Position"
UNKNOWN_SOURCE = "unknown"

# Source priority: the first source wins when two carry the same URL.
SOURCE_RANK: dict[str, int] = {"ats": 0, "board": 1, "cards": 2}

# CSS selector lists of the search-result card source.
CARD_SELECTOR = ".job-card-container, .jobs-search-results__list-item, .base-card, [data-job-id]"
CARD_TITLE_SELECTOR = ".job-card-list__title, .base-search-card__title, a[data-anonymize=\"job-title\"]"
CARD_COMPANY_SELECTOR = (
    ".job-card-container__company-name, .base-search-card__subtitle, .artdeco-entity-lockup__subtitle"
)
CARD_LOCATION_SELECTOR = (
    ".job-card-container__metadata-wrapper, .job-search-card__location, .base-search-card__metadata"
)
CARD_LINK_SELECTOR = "a[data-anonymize=\"job-title\"], a.base-card__full-link, a.job-card-list__title"

# Register search hits qualify only with this status label (comma-below t).
ACTIVE_STATUS_LABEL = "Funcțiune"

# Path of an applicant-tracking detail page under the listing host.
ATS_DETAIL_PATH = "/careersection/external/jobdetail.ftl?job="

# Company model: (field, required, type, allowed values) in model order.
COMPANY_MODEL: tuple[tuple[str, bool, str, tuple[str, ...] | None], ...] = (
    ("id", True, "string", None),
    ("company", True, "string", None),
    ("brand", False, "string", None),
    ("group", False, "string", None),
    ("status", False, "string", COMPANY_STATUSES),
    ("location", False, "array", None),
    ("website", False, "array", None),
    ("career", False, "array", None),
    ("lastScraped", False, "string", None),
    ("scraperFile", False, "string", None),
)

# Source label of register records written to the company cache.
REGISTRY_SOURCE = "ANAF"
