"""Billing: price list, carts and totals, invoice numbering, invoice views and the simple ledger."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labspark.functions.codes import invoice_number
from labspark.functions.text import blank_to
from labspark.operators.keyed import apply_keyed_changes, assign_ids, high_water_mark
from labspark.schemas import MONEY, TOTAL
from labspark.session import materialize

# Invoice number prefix: invoices read "{prefix}-{year}-{n:04d}".
INVOICE_PREFIX = "RL"
# The discount a cart may take, in percent; a negative discount is a surcharge.
MAX_DISCOUNT_PCT = 10


def list_bills(bills: DataFrame) -> DataFrame:
    """All invoice headers with short column names, newest id first."""
    return bills.select(
        "id", F.col("invoice_no").alias("invoice"), F.col("patient_name").alias("patient"),
        "phone", "total", F.col("payment_method").alias("payment"),
        F.col("created_at").alias("date"),
    ).orderBy(F.desc("id"))


def invoice_detail(bills: DataFrame, bill_items: DataFrame) -> DataFrame:
    """Per invoice number, the lowest-id bill and its (test_name, price) lines by line id.

    Lines of numbers that match no bill are left out; an invoice without lines gets an
    empty list. The lines are gathered per invoice after a map-side partial collect.
    """
    heads = (
        bills.filter(F.col("invoice_no").isNotNull())
        .groupBy("invoice_no")
        .agg(
            F.min_by(
                F.struct(
                    F.col("id").alias("bill_id"), "patient_name", "phone", "total",
                    "payment_method", "created_at",
                ),
                F.col("id"),
            ).alias("_h")
        )
        .select("invoice_no", "_h.*")
    )
    lines = (
        bill_items.filter(F.col("invoice_no").isNotNull())
        .groupBy(F.col("invoice_no").alias("_inv"))
        .agg(F.array_sort(F.collect_list(F.struct("id", "test_name", "price"))).alias("_lines"))
    )
    joined = heads.join(lines, heads["invoice_no"] == lines["_inv"], "left")
    as_lines = F.transform(
        F.col("_lines"),
        lambda x: F.struct(x["test_name"].alias("test_name"), x["price"].alias("price")),
    )
    empty = F.array().cast("array<struct<test_name:string,price:decimal(12,2)>>")
    return joined.select(
        "invoice_no", "bill_id", "patient_name", "phone", "total", "payment_method",
        "created_at", F.coalesce(as_lines, empty).alias("lines"),
    )


def receipt_view(invoices: DataFrame) -> DataFrame:
    """``invoice_detail`` rows as printed on a receipt: blank patient, phone and payment
    method read ``NIL``."""
    out = invoices
    for c in ("patient_name", "phone", "payment_method"):
        out = out.withColumn(c, blank_to(F.col(c), "NIL"))
    return out


def validate_patients(entries: DataFrame) -> DataFrame:
    """Flag entries whose name or phone is NULL or exactly ''; white space is not empty."""

    def blank(c: str) -> Column:
        return F.coalesce(F.col(c) == "", F.lit(True))

    return entries.select("*", (blank("patient_name") | blank("phone")).alias("invalid"))


def price_cart(cart_lines: DataFrame, tests: DataFrame, removals: DataFrame | None = None) -> DataFrame:
    """Catalogue name and price for each (cart_id, line_id, test_id) line, removals dropped.

    A test repeated in a cart gives one row per line; the catalogue price is used (NULL kept).
    """
    lines = cart_lines
    if removals is not None:
        gone = removals.select(F.col("line_id").alias("_gone")).filter(F.col("_gone").isNotNull())
        lines = lines.join(gone, lines["line_id"] == gone["_gone"], "left_anti")
    cat = tests.select(F.col("id").alias("_tid"), "name", "price")
    return lines.join(cat, lines["test_id"] == cat["_tid"], "left").select(
        "cart_id", "line_id", "test_id", "name", "price"
    )


def discount_pct(discount: Column) -> Column:
    """Discount text to a whole percent: blank is 0, capped above at the maximum only."""
    pct = F.coalesce(F.trim(discount).try_cast("int"), F.lit(0))
    return F.least(pct, F.lit(MAX_DISCOUNT_PCT))


def bill_totals(lines: DataFrame, carts: DataFrame) -> DataFrame:
    """Per cart: subtotal of line prices (NULL as 0), percent, and the discounted total.

    total = max(0, subtotal - subtotal * pct / 100), half-up to 2 places; a cart without
    lines totals 0.00. Blank discounts are read as 0 before capping.
    """
    sums = lines.groupBy(F.col("cart_id").alias("_cart")).agg(
        F.sum(F.coalesce(F.col("price"), F.lit(0).cast(MONEY))).alias("_sub")
    )
    joined = carts.join(sums, carts["cart_id"] == sums["_cart"], "left")
    subtotal = F.coalesce(F.col("_sub"), F.lit(0).cast(MONEY))
    pct = discount_pct(F.col("discount"))
    raw = subtotal - subtotal * pct.cast("decimal(10,0)") / F.lit(100)
    total = F.round(F.greatest(raw, F.lit(0).cast(MONEY)), 2)
    return joined.select(
        "cart_id", subtotal.cast(MONEY).alias("subtotal"), pct.alias("pct"),
        total.cast(MONEY).alias("total"),
    )


def generate_invoices(
    bills: DataFrame, bill_items: DataFrame, requests: DataFrame, prefix: str = INVOICE_PREFIX
) -> tuple[DataFrame, DataFrame]:
    """Number invoice requests and return the new (headers, lines).

    ``requests`` holds ``seq``, ``now``, patient_name, phone, total, payment_method and
    ``tests`` as an array of (test_name, price). The n-th request of the batch gets number
    existing-bill-count + n in the year of ``now``, with no yearly reset. The total is stored
    as supplied. Header ids continue above the bills mark; line ids above the bill_items mark
    in (seq, position) order. Headers carry ``line_count``.
    """
    # Requests often hold joins, and numbering reads them several times.
    ranked = materialize(assign_ids(materialize(requests, "requests"), ["seq"], 0, id_col="_rank"), "invoices")
    bill_mark = high_water_mark(bills)
    existing = bills.select(F.count(F.lit(1))).scalar()
    headers = ranked.select(
        (bill_mark + F.col("_rank")).alias("id"),
        invoice_number(F.year("now"), existing + F.col("_rank"), prefix).alias("invoice_no"),
        "patient_name", "phone", F.col("total").cast(MONEY).alias("total"), "payment_method",
        F.col("now").alias("created_at"),
        F.coalesce(F.size("tests"), F.lit(0)).cast("int").alias("line_count"),
        "seq", "tests",
    )
    exploded = headers.select(
        "seq", "invoice_no", F.posexplode("tests").alias("_pos", "_t")
    ).select(
        "seq", "_pos", "invoice_no", F.col("_t.test_name").alias("test_name"),
        F.col("_t.price").cast(MONEY).alias("price"),
    )
    lines = assign_ids(exploded, ["seq", "_pos"], high_water_mark(bill_items)).select(
        "id", "invoice_no", "test_name", "price"
    )
    return headers.drop("seq", "tests"), lines


def new_tests(tests: DataFrame, rows: DataFrame, last_id: Column | None = None) -> DataFrame:
    """Price-list rows from (``seq``, name, price), ids above ``last_id`` (default: the list's largest); repeats allowed."""
    mark = high_water_mark(tests) if last_id is None else last_id
    new = assign_ids(rows.select("seq", "name", F.col("price").cast(MONEY)), ["seq"], mark)
    return new.drop("seq")


def reprice_tests(tests: DataFrame, changes: DataFrame) -> DataFrame:
    """Set the price of every row with exactly the changed name; last change per name wins."""
    return apply_keyed_changes(tests, changes, "name", ["price"])


def add_billing(billing: DataFrame | None, rows: DataFrame, as_of: dt.date | Column, last_id: Column | None = None) -> DataFrame:
    """New one-line ledger bills from (``seq``, patient_name, test_name, amount), dated ``as_of``; ids as for tests."""
    mark = last_id if last_id is not None else high_water_mark(billing) if billing is not None else 0
    day = as_of if isinstance(as_of, Column) else F.lit(as_of)
    new = assign_ids(rows.select("seq", "patient_name", "test_name", "amount"), ["seq"], mark)
    return new.select(
        "id", "patient_name", "test_name", F.col("amount").cast(MONEY).alias("amount"),
        day.cast("date").alias("date"),
    )


def test_sales(bills: DataFrame, bill_items: DataFrame) -> DataFrame:
    """Per month and test name: billed lines, revenue, share, rank and change against the calendar month before.

    A line belongs to the month of the lowest-id bill with its number; lines without such a bill or time are left out. Names
    count exactly as stored, NULL as one name. Windows only see one row per month and test.
    """
    month = F.trunc("created_at", "month")
    first = bills.where("invoice_no is not null").groupBy(F.col("invoice_no").alias("_no")).agg(F.min_by(month, "id").alias("month"))
    lines = bill_items.join(first, bill_items["invoice_no"] == first["_no"]).where("month is not null")
    sales = lines.groupBy("month", "test_name").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.coalesce("price", F.lit(0).cast(MONEY))).cast(TOTAL).alias("revenue")
    )
    of_month, of_test = Window.partitionBy("month"), Window.partitionBy("test_name").orderBy("month")
    whole = F.sum("revenue").over(of_month)
    before = F.when(F.lag("month").over(of_test) == F.add_months("month", -1), F.lag("revenue").over(of_test))
    return sales.select(
        "month", "test_name", "lines", "revenue", F.try_divide(F.col("revenue").cast("double"), whole.cast("double")).alias("share"),
        F.rank().over(of_month.orderBy(F.desc("revenue"))).cast("long").alias("position"),
        (F.col("revenue") - F.coalesce(before, F.lit(0))).cast(TOTAL).alias("change"),
    )


def invoice_audit(bills: DataFrame, bill_items: DataFrame) -> DataFrame:
    """Every bill with its lines' count and sum, the lowest total that a discount allows, and the first finding that applies.

    Bills that share a number each show all lines of that number.
    """
    sums = bill_items.where("invoice_no is not null").groupBy(F.col("invoice_no").alias("_no")).agg(
        F.count(F.lit(1)).alias("line_count"), F.sum(F.coalesce("price", F.lit(0).cast(MONEY))).alias("_sum")
    )
    uses = bills.where("invoice_no is not null").groupBy(F.col("invoice_no").alias("_used")).agg(F.count(F.lit(1)).alias("_uses"))
    joined = bills.join(sums, bills["invoice_no"] == sums["_no"], "left").join(uses, bills["invoice_no"] == uses["_used"], "left")
    subtotal = F.coalesce("_sum", F.lit(0)).cast(TOTAL)
    known = joined.select(
        "id", "invoice_no", "total", F.coalesce("line_count", F.lit(0)).alias("line_count"), subtotal.alias("subtotal"),
        F.round(subtotal * (100 - MAX_DISCOUNT_PCT) / 100, 2).cast(TOTAL).alias("lowest"), "_uses",
    )
    finding = (
        F.when(F.col("invoice_no").isNull(), "no number").when(F.col("_uses") > 1, "shared number").when(F.col("line_count") == 0, "no lines")
        .when(F.col("total").isNull(), "no total").when(F.col("total") < F.col("lowest"), "too low")
        .when(F.col("total") > F.col("subtotal"), "surcharge").otherwise("ok")
    )
    return known.withColumn("finding", finding).drop("_uses")


def orphan_lines(bills: DataFrame, bill_items: DataFrame) -> DataFrame:
    """Invoice lines whose number no bill has, those without a number included."""
    return bill_items.join(bills.select("invoice_no").distinct(), "invoice_no", "left_anti").select(*bill_items.columns)


def payment_reconciliation(leads: DataFrame, payments: DataFrame) -> DataFrame:
    """Each lead's payment mark against its gateway payments, and payments of unknown leads.

    Only the exact status ``Paid`` counts. Payments of a lead with the same payment id count once, those without one each.
    """
    per_id = payments.where("lead_id is not null").groupBy("lead_id", "payment_id").agg(F.count_if(F.col("status") == "Paid").alias("_n"))
    once = F.when(F.col("payment_id").isNull(), F.col("_n")).otherwise(F.least("_n", F.lit(1)))
    paid = per_id.groupBy(F.col("lead_id").alias("_lead")).agg(F.sum(once).alias("_paid"))
    joined = leads.select("id", "amount", "payment_status").join(paid, F.col("id") == F.col("_lead"), "full")
    marked = F.when(F.col("id").isNotNull(), F.coalesce(F.col("payment_status") == "Paid", F.lit(False)))
    known = joined.select(F.coalesce("id", "_lead").alias("lead_id"), "amount", marked.alias("marked"), F.coalesce("_paid", F.lit(0)).alias("paid"))
    finding = (
        F.when(F.col("marked").isNull(), "unknown lead").when(F.col("paid") > 1, "paid twice")
        .when(F.col("paid") == 1, F.when(F.col("marked"), "settled").otherwise("not marked"))
        .otherwise(F.when(F.col("marked"), "no payment").otherwise("open"))
    )
    return known.where("lead_id is not null").withColumn("finding", finding)


def test_pairs(bill_items: DataFrame) -> DataFrame:
    """Pairs of tests billed on the same invoice: how often, as a share of each test's invoices, and against chance (``lift``).

    Invoices with the same set of tests are counted first, so a common combination is paired once and not for every
    invoice. A set is as long as the catalogue at most. Names count exactly as stored, and once an invoice.
    """
    lines = bill_items.where("invoice_no is not null and test_name is not null")
    sets = lines.groupBy("invoice_no").agg(F.sort_array(F.collect_set("test_name")).alias("tests"))
    sets = materialize(sets.groupBy("tests").agg(F.count(F.lit(1)).alias("n")), "test-sets")
    single = sets.select(F.explode("tests").alias("test"), "n").groupBy("test").agg(F.sum("n").alias("uses"))
    firsts = sets.select("tests", "n", F.posexplode("tests").alias("place", "test_a"))
    pairs = firsts.select("test_a", F.explode(F.slice("tests", F.col("place") + 2, F.size("tests"))).alias("test_b"), "n")
    both = pairs.groupBy("test_a", "test_b").agg(F.sum("n").alias("invoices"))
    uses = lambda side: single.select(F.col("test").alias(f"test_{side}"), F.col("uses").alias(f"_{side}"))
    every = sets.select(F.sum("n")).scalar()
    return both.join(uses("a"), "test_a").join(uses("b"), "test_b").select(
        "test_a", "test_b", "invoices", (F.col("invoices") / F.col("_a")).alias("share_a"), (F.col("invoices") / F.col("_b")).alias("share_b"),
        (F.col("invoices").cast("double") * every / (F.col("_a").cast("double") * F.col("_b"))).alias("lift"),
    )
