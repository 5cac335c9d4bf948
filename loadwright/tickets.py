"""Schemas and input file layouts for the seven tables of the ticket resale warehouse."""

from loadwright.specs import (
    ColumnSpec,
    FileLayout,
    ForeignKey,
    TableSpec,
    columns,
    required,
)

# User preference columns, one per event type, in schema order.
TASTES = (
    "likesports",
    "liketheatre",
    "likeconcerts",
    "likejazz",
    "likeclassical",
    "likeopera",
    "likerock",
    "likevegas",
    "likebroadway",
    "likemusicals",
)

# The schema, distribution key and sort key of each table. Columns are in file order.
USERS = TableSpec(
    "ticket_users",
    required(userid="BIGINT")
    + columns(
        username="CHAR(8)",
        firstname="VARCHAR(30)",
        lastname="VARCHAR(30)",
        city="VARCHAR(30)",
        state="CHAR(2)",
        email="VARCHAR(100)",
        phone="CHAR(14)",
        **dict.fromkeys(TASTES, "BOOLEAN"),
    ),
    dist_key="userid",
    sort_key="userid",
)
VENUES = TableSpec(
    "venues",
    required(venueid="BIGINT")
    + columns(
        venuename="VARCHAR(100)",
        venuecity="VARCHAR(30)",
        venuestate="CHAR(2)",
        venueseats="INT",
    ),
    dist_key="venueid",
    sort_key="venueid",
)
CATEGORIES = TableSpec(
    "categories",
    required(catid="BIGINT")
    + columns(catgroup="VARCHAR(10)", catname="VARCHAR(10)", catdesc="VARCHAR(50)"),
    dist_key="catid",
    sort_key="catid",
)
CALENDAR = TableSpec(
    "calendar_days",
    (
        *required(
            dateid="BIGINT",
            caldate="DATE",
            day="CHAR(3)",
            week="SMALLINT",
            month="CHAR(5)",
            qtr="CHAR(5)",
            year="SMALLINT",
        ),
        ColumnSpec("holiday", "BOOLEAN", default="false"),
    ),
    dist_key="dateid",
    sort_key="dateid",
)
EVENTS = TableSpec(
    "ticket_events",
    required(eventid="BIGINT", venueid="BIGINT", catid="BIGINT", dateid="BIGINT")
    + columns(eventname="VARCHAR(200)", starttime="TIMESTAMP_NTZ"),
    dist_key="eventid",
    sort_key="dateid",
)
LISTINGS = TableSpec(
    "listings",
    required(
        listid="BIGINT",
        sellerid="BIGINT",
        eventid="BIGINT",
        dateid="BIGINT",
        numtickets="SMALLINT",
    )
    + columns(
        priceperticket="DECIMAL(8,2)",
        totalprice="DECIMAL(8,2)",
        listtime="TIMESTAMP_NTZ",
    ),
    dist_key="listid",
    sort_key="dateid",
)
SALES = TableSpec(
    "ticket_sales",
    required(
        salesid="BIGINT",
        listid="BIGINT",
        sellerid="BIGINT",
        buyerid="BIGINT",
        eventid="BIGINT",
        dateid="BIGINT",
        qtysold="SMALLINT",
    )
    + columns(
        pricepaid="DECIMAL(8,2)", commission="DECIMAL(8,2)", saletime="TIMESTAMP_NTZ"
    ),
    dist_key="listid",
    sort_key="dateid",
)
TABLES = (USERS, VENUES, CATEGORIES, CALENDAR, EVENTS, LISTINGS, SALES)

# The names and formats of the delivered files, as agreed with the senders.
MONTH_FIRST_TIME = "M/d/yyyy H:mm:ss"
USERS_FILE = FileLayout("allusers_pipe.txt", USERS, fill_missing=True)
VENUES_FILE = FileLayout("venue_pipe.txt", VENUES, fill_missing=True)
CATEGORIES_FILE = FileLayout("category_pipe.txt", CATEGORIES, fill_missing=True)
CALENDAR_FILE = FileLayout("date2008_pipe.txt", CALENDAR, fill_missing=True)
EVENTS_FILE = FileLayout("allevents_pipe.txt", EVENTS, fill_missing=True)
LISTINGS_FILE = FileLayout("listings_pipe.txt", LISTINGS, max_errors=5)
SALES_FILE = FileLayout(
    "sales_tab.txt",
    SALES,
    delimiter="\t",
    time_formats=(MONTH_FIRST_TIME,),
    max_errors=100,
)
LAYOUTS = (
    USERS_FILE,
    VENUES_FILE,
    CATEGORIES_FILE,
    CALENDAR_FILE,
    EVENTS_FILE,
    LISTINGS_FILE,
    SALES_FILE,
)

# Foreign keys between the tables. A standard load does not enforce them.
FOREIGN_KEYS = (
    ForeignKey(EVENTS, "venueid", VENUES),
    ForeignKey(EVENTS, "catid", CATEGORIES),
    ForeignKey(EVENTS, "dateid", CALENDAR),
    ForeignKey(LISTINGS, "sellerid", USERS),
    ForeignKey(LISTINGS, "eventid", EVENTS),
    ForeignKey(LISTINGS, "dateid", CALENDAR),
    ForeignKey(SALES, "listid", LISTINGS),
    ForeignKey(SALES, "sellerid", USERS),
    ForeignKey(SALES, "buyerid", USERS),
    ForeignKey(SALES, "eventid", EVENTS),
    ForeignKey(SALES, "dateid", CALENDAR),
)
