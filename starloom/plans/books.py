"""Book sales and review mart: rating, time, store and category dimensions,
a review fact, a sales fact rated by average stars, and five questions on them.

Inputs are generic tables: ``books`` (isbn, category_id), ``reviews``
(isbn, stars), ``sales`` (sales_id, sales_date, store_id) and ``details``
(sales_id, isbn, price).

Rating a sale line by its book's reviews multiplies the line by the number
of reviews when done as a plain outer join.  Here reviews are first reduced
to one row per book (star sum and count), which gives the same averages
exactly while every sale line joins at most one review row.
"""

from __future__ import annotations


from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.bands import literal_table, rating_label
from starloom.functions.formats import month_text, month_year_key, year_text
from starloom.operators.windows import rows_at_max
from starloom.sources.sinks import write_tables


def category_dim(books: DataFrame) -> DataFrame:
    return books.select("category_id").distinct()


def store_dim(sales: DataFrame) -> DataFrame:
    return sales.select("store_id").distinct()


def rating_dim(reviews: DataFrame) -> DataFrame:
    """Every star value reviewed, plus 0 for unreviewed books, with its description."""
    zero = literal_table(reviews.sparkSession, [(0,)], "stars int")
    stars = reviews.select(F.col("stars").cast("int")).where(F.col("stars").isNotNull())
    return (stars.unionByName(zero).distinct()
            .select("stars", rating_label("stars").alias("rating_desc")))


def book_time_dim(sales: DataFrame) -> DataFrame:
    """One member per month with sales: 'MMyyyy' key, 'MM' month, 'yyyy' year."""
    return (sales.select(month_year_key("sales_date").alias("time_id"),
                         month_text("sales_date").alias("month"),
                         year_text("sales_date").alias("year"))
            .where(F.col("time_id").isNotNull()).distinct())


def review_fact(books: DataFrame, reviews: DataFrame) -> DataFrame:
    """Number of reviews by book category and star rating."""
    return (reviews.select("isbn", "stars").join(books.select("isbn", "category_id"), "isbn")
            .groupBy("category_id", "stars").agg(F.count(F.lit(1)).alias("number_of_reviews")))


def book_sales_fact(books: DataFrame, reviews: DataFrame, sales: DataFrame, details: DataFrame) -> DataFrame:
    """Books sold and sales by category, month, store and rounded average rating.

    Step 1 rates each (category, month, store, sale, price) group by the mean
    stars of the joined review rows (0 for a book without reviews), rounded
    half away from zero with integer arithmetic: floor((2 s + c) / 2 c).
    Step 2 counts those groups and sums their price.
    """
    per_book = reviews.groupBy("isbn").agg(F.sum("stars").alias("_s"), F.count(F.lit(1)).alias("_c"))
    lines = (details.select("sales_id", "isbn", "price")
             .join(sales.select("sales_id", month_year_key("sales_date").alias("time_id"), "store_id"),
                   "sales_id")
             .join(books.select("isbn", "category_id"), "isbn")
             .join(per_book, "isbn", "left")
             .select("category_id", "time_id", "store_id", "sales_id", "price",
                     F.coalesce("_s", F.lit(0)).alias("_s"), F.coalesce("_c", F.lit(1)).alias("_c")))
    rated = (lines.groupBy("category_id", "time_id", "store_id", "sales_id", "price")
             .agg(F.sum("_s").alias("_s"), F.sum("_c").alias("_c"))
             .select("category_id", "time_id", "store_id", "price",
                     F.floor((F.col("_s") * 2 + F.col("_c")) / (F.col("_c") * 2)).cast("int").alias("stars")))
    return (rated.groupBy("category_id", "time_id", "store_id", "stars")
            .agg(F.count(F.lit(1)).alias("number_of_books"), F.sum("price").alias("total_sales")))


def build_review_mart(books: DataFrame, reviews: DataFrame, target: str) -> dict[str, str]:
    """Write the category and rating dimensions and the review fact."""
    return write_tables({"category_dim": category_dim(books), "rating_dim": rating_dim(reviews),
                         "review_fact": review_fact(books, reviews)}, target)


def build_sales_mart(books: DataFrame, reviews: DataFrame, sales: DataFrame, details: DataFrame,
                     target: str) -> dict[str, str]:
    """Write the time, store and category dimensions and the sales fact."""
    return write_tables({"time_dim": book_time_dim(sales), "store_dim": store_dim(sales),
                         "category_dim": category_dim(books),
                         "sales_fact": book_sales_fact(books, reviews, sales, details)}, target)


# ---------------------------------------------------------------- questions

def store_month_sales(fact: DataFrame) -> DataFrame:
    """Store, month and sales of every fact row (not summed)."""
    return fact.select("store_id", F.substring("time_id", 1, 2).alias("month"), "total_sales")


def books_by_category(fact: DataFrame) -> DataFrame:
    return fact.groupBy("category_id").agg(F.sum("number_of_books").alias("books_sold"))


def top_sales_row_category(fact: DataFrame) -> DataFrame:
    """Category of every fact row whose sales equal the largest row's, ties included."""
    return rows_at_max(fact, "total_sales").select("category_id", "total_sales")


def five_star_reviews(review_fact_df: DataFrame) -> DataFrame:
    """Five-star reviews per reviewed category, 0 where there are none."""
    return review_fact_df.groupBy("category_id").agg(
        F.coalesce(F.sum(F.when(F.col("stars") == 5, F.col("number_of_reviews")).otherwise(F.lit(0))),
                   F.lit(0)).cast("bigint").alias("five_stars"))


def five_star_reviews_union(review_fact_df: DataFrame) -> DataFrame:
    """Five-star counts united with zeros for other categories; largest per category."""
    fives = (review_fact_df.where(F.col("stars") == 5)
             .select("category_id", F.col("number_of_reviews").alias("five_stars")))
    zeros = (review_fact_df.where(~F.col("stars").eqNullSafe(5))
             .select("category_id", F.lit(0).cast("bigint").alias("five_stars")))
    return (fives.union(zeros).distinct()
            .groupBy("category_id").agg(F.max("five_stars").alias("five_stars")))


def five_star_sales_rows(fact: DataFrame) -> DataFrame:
    """Number of sales fact rows rated five per category (rows, not reviews)."""
    return fact.groupBy("category_id").agg(F.count_if(F.col("stars") == 5).alias("five_star_rows"))


def reviews_by_category(review_fact_df: DataFrame) -> DataFrame:
    """Reviews per category, fewest first (ties by category)."""
    return (review_fact_df.groupBy("category_id").agg(F.sum("number_of_reviews").alias("number_of_reviews"))
            .orderBy(F.col("number_of_reviews").asc(), F.col("category_id").asc()))
