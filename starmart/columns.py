"""Column names and placeholder values shared by all layers."""

# Sales extract columns, after header normalisation.
SALE_DATE = "sale_date"
CODE = "ce_brand_flvr"
PRODUCT_NAME = "brand_nm"
ZONE = "btlr_org_lvl_a_desc"
AREA = "btlr_org_lvl_b_desc"
DISTRIBUTOR = "btlr_org_lvl_c_desc"
CHANNEL = "trade_chnl_desc"
PACKAGE = "pkg_desc"
VOLUME = "volume"
REMARK = "remark"
SALES_COLUMNS = (
    SALE_DATE,
    CODE,
    PRODUCT_NAME,
    ZONE,
    AREA,
    DISTRIBUTOR,
    CHANNEL,
    PACKAGE,
    VOLUME,
    REMARK,
)

# Channel lookup columns.
TRADE_GROUP = "trade_group_desc"
TRADE_TYPE = "trade_type_desc"
CHANNEL_COLUMNS = (CHANNEL, TRADE_GROUP, TRADE_TYPE)

# Columns derived during cleaning.
DATE = "date"
AMOUNT = "usd_volume"

# False if the sale's source file had no region column, as opposed to an empty region field.
HAS_REGION = "has_region"

# Aggregate measures.
N_SALES = "n_sales"
TOTAL = "total_sales_usd"

# Placeholders for a missing key and for a channel not found in the lookup.
UNKNOWN = "UNKNOWN"
UNLISTED = "UNLISTED"
