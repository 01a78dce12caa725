"""Display labels for dashboard metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array_position, lit, when

from tillflow.functions.columns import ColumnOrName, column

# Chart labels, exactly as the dashboard expects them.
FEMALE, MALE = "女", "男"
AGE_BANDS = ("20岁以下", "20岁至29岁", "30岁以上")
PAYING = "消费用户"
NOT_PAYING = "非消费用户"
OTHER = "其他"

ITEM_PAGE = "good_detail"
PAYMENT_PAGE = "payment"

# Purchase funnel page IDs and their labels, in funnel order.
FUNNEL_STEP_LABELS = {
    "home": "首页",
    ITEM_PAGE: "商品详情",
    "cart": "加购物车",
    "trade": "订单",
    PAYMENT_PAGE: "支付",
}


def gender_label(gender: ColumnOrName) -> Column:
    """Map 'F' to the female label and any other code to the male label, preserving nulls."""
    gender = column(gender)
    return when(gender == "F", FEMALE).when(gender.isNotNull(), MALE)


def age_band(age: ColumnOrName) -> Column:
    """Bucket an age into under 20, 20 to 29, or 30 and over, preserving nulls."""
    age = column(age)
    youngest, middle, oldest = AGE_BANDS
    return when(age < 20, youngest).when(age < 30, middle).when(age >= 30, oldest)


def funnel_stage(page_id: ColumnOrName) -> Column:
    """Return a page's 1-based position in the purchase funnel, or null for non-funnel pages."""
    position = array_position(lit(list(FUNNEL_STEP_LABELS)), column(page_id)).cast(
        "int"
    )
    return when(position > 0, position)
