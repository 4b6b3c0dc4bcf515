"""IRI constants for the people, organisations, places and works queried by the jobs."""

NAMESPACE = "urn:x:"
PREDICATE_PREFIX = NAMESPACE + "p:"
CLASS_PREFIX = NAMESPACE + "c:"
GRAPH = NAMESPACE + "g:"
PERSON_PREFIX = NAMESPACE + "person:"
ORG_PREFIX = NAMESPACE + "org:"
HANDLE_PREFIX = NAMESPACE + "handle:"

MAIN_CATALOG = NAMESPACE + "catalog:main"
CORE_GRAPH = GRAPH + "core"
DERIVED_GRAPH = GRAPH + "derived"
PERSON_CLASSES = tuple(
    CLASS_PREFIX + name for name in ("Engineer", "Student", "Researcher", "Artist")
)

ACTIVE = PREDICATE_PREFIX + "active"
AGE = PREDICATE_PREFIX + "age"
AUTHORS = PREDICATE_PREFIX + "authors"
BASED_IN = PREDICATE_PREFIX + "based_in"
BUDGET = PREDICATE_PREFIX + "budget"
CITES = PREDICATE_PREFIX + "cites"
CREATOR = PREDICATE_PREFIX + "creator"
EMAIL = PREDICATE_PREFIX + "email"
EMPLOYER = PREDICATE_PREFIX + "employer"
JOINED = PREDICATE_PREFIX + "joined"
LABEL = PREDICATE_PREFIX + "label"
LIKES = PREDICATE_PREFIX + "likes"
LISTS = PREDICATE_PREFIX + "lists"
LIVES_IN = PREDICATE_PREFIX + "lives_in"
MADE_AT = PREDICATE_PREFIX + "made_at"
MENTOR = PREDICATE_PREFIX + "mentor"
NAME = PREDICATE_PREFIX + "name"
PRICE = PREDICATE_PREFIX + "price"
PUBLISHED = PREDICATE_PREFIX + "published"
STAFF = PREDICATE_PREFIX + "staff"
SUMMARY = PREDICATE_PREFIX + "summary"
WITHIN = PREDICATE_PREFIX + "within"
