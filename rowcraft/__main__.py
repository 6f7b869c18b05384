"""Command line: run one job over a data folder and save or show its result.

    spark-submit rowcraft/__main__.py <job> <data_dir> [--out PATH] [the job's own options]
    python -m rowcraft degrees_of_separation <data_dir> --source 5306 --target 14 --max-depth 10
    python -m rowcraft word_count_stream <data_dir> --root <folder with the stream's progress>

``<job> --help`` lists a job's options.  The master and resources come from the
launcher (spark-submit or the environment); nothing here picks them.  Spark
starts only if all options are valid and none that the job needs is missing.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from rowcraft.session import recommended_builder
from rowcraft.plans import graph, ingest, loads, movies, records, recommend, similarity, text, weather
from rowcraft.streaming import jobs as streams

JOBS = {
    "rating_histogram": movies.rating_histogram,
    "popular_movies": movies.popular_movies,
    "popular_movies_named": movies.popular_movies_named,
    "most_rated_movies": movies.most_rated_movies,
    "movie_rating_stats": movies.movie_rating_stats,
    "top_movies_by_mean": movies.top_movies_by_mean,
    "user_activity_stats": movies.user_activity_stats,
    "movie_ratings_by_year": movies.movie_ratings_by_year,
    "genre_popularity": movies.genre_popularity,
    "approx_distinct_raters": movies.approx_distinct_raters,
    "late_ratings_by_load_date": movies.late_ratings_by_load_date,
    "catalog_near_duplicates": movies.catalog_near_duplicates,
    "word_counts_raw": text.word_counts_raw,
    "word_counts_normalized": text.word_counts_normalized,
    "word_counts_sorted": text.word_counts_sorted,
    "word_counts_by_book": text.word_counts_by_book,
    "top_words": text.top_words,
    "book_keywords": text.book_keywords,
    "approx_top_words": text.approx_top_words,
    "approx_distinct_words": text.approx_distinct_words,
    "line_substring_counts": text.line_substring_counts,
    "lines_naming_people": text.lines_naming_people,
    "teenagers_sql": records.teenagers_sql,
    "friends_by_age": records.friends_by_age,
    "friends_by_name": records.friends_by_name,
    "customer_spend": records.customer_spend,
    "customer_item_spend": records.customer_item_spend,
    "item_revenue": records.item_revenue,
    "hotel_traveler_mix": records.hotel_traveler_mix,
    "hotel_score_by_traveler_type": records.hotel_score_by_traveler_type,
    "hotel_traveler_pair_counts": records.hotel_traveler_pair_counts,
    "hotel_review_correlations": records.hotel_review_correlations,
    "hotel_score_report": records.hotel_score_report,
    "product_association_rules": records.product_association_rules,
    "max_temperature_by_station": weather.max_temperature_by_station,
    "max_precipitation_by_station": weather.max_precipitation_by_station,
    "station_temperature_extremes": weather.station_temperature_extremes,
    "station_monthly_max": weather.station_monthly_max,
    "station_daily_range": weather.station_daily_range,
    "station_temperature_quantiles": weather.station_temperature_quantiles,
    "readings_quality_split": weather.readings_quality_split,
    "station_weekly_precipitation": weather.station_weekly_precipitation,
    "station_heat_waves": weather.station_heat_waves,
    "similar_movies": similarity.similar_movies,
    "similar_movies_same_genre": similarity.similar_movies_same_genre,
    "similar_movies_by_genre_overlap": similarity.similar_movies_by_genre_overlap,
    "top_similar_movies_all": similarity.top_similar_movies_all,
    "item_jaccard_similarity": similarity.item_jaccard_similarity,
    "most_co_rated_pairs": similarity.most_co_rated_pairs,
    "similarity_table_export": similarity.similarity_table_export,
    "approx_similar_movies": similarity.approx_similar_movies,
    "similar_movie_pairs": similarity.similar_movie_pairs,
    "recommendations_from_similar_movies": similarity.recommendations_from_similar_movies,
    "adjacency_text_ingest": graph.adjacency_text_ingest,
    "vertex_degrees": graph.vertex_degrees,
    "bfs_distances": graph.bfs_distances,
    "bfs_level_stats": graph.bfs_level_stats,
    "bfs_paths_count": graph.bfs_paths_count,
    "degrees_of_separation": graph.degrees_of_separation,
    "degrees_of_separation_batch": graph.degrees_of_separation_batch,
    "connected_components": graph.connected_components,
    "vertex_triangles": graph.vertex_triangles,
    "vertex_page_rank": graph.vertex_page_rank,
    "strongest_chains": graph.strongest_chains,
    "als_model_factors": recommend.als_model_factors,
    "recommendations_all_users": recommend.recommendations_all_users,
    "user_recommendations": recommend.user_recommendations,
    "similar_movies_by_factors": recommend.similar_movies_by_factors,
    "recommender_tuning": recommend.recommender_tuning,
    "recommender_comparison": recommend.recommender_comparison,
    "ratings_from_text": ingest.ratings_from_text,
    "catalog_from_text": ingest.catalog_from_text,
    "similar_movies_from_text": ingest.similar_movies_from_text,
    "ratings_dedup_load": loads.ratings_dedup_load,
    "latest_ratings_merge": loads.latest_ratings_merge,
    "nightly_ratings_refresh": loads.nightly_ratings_refresh,
    "rating_histogram_stream": streams.rating_histogram_stream,
    "customer_spend_stream": streams.customer_spend_stream,
    "station_max_stream": streams.station_max_stream,
    "word_count_stream": streams.word_count_stream,
    "movie_daily_counts_stream": streams.movie_daily_counts_stream,
    "most_rated_movies_stream": streams.most_rated_movies_stream,
    "rating_sessions_stream": streams.rating_sessions_stream,
}

NEEDED = {"anchor", "user_id"}


def parsed(argv: list[str] | None = None) -> tuple[str, list[str], dict[str, object], str | None]:
    """(job, its input, its other arguments, output path) of a command line."""
    parser = argparse.ArgumentParser(prog="rowcraft")
    jobs = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        own = jobs.add_parser(name, help=(inspect.getdoc(job) or "").split("\n")[0].replace("%", "%%"))
        _, source, *options = inspect.signature(job).parameters.values()
        own.add_argument("input", metavar=source.name, help="folder, file or URI to read")
        own.add_argument("--out", help="write the result here as parquet instead of showing it")
        for o in options:
            needed = o.default is inspect.Parameter.empty or o.name in NEEDED
            many = isinstance(o.default, tuple)
            one = o.default[0] if many and o.default else o.default
            kind = {"type": type(one) if isinstance(one, (int, float)) else str, "nargs": "+" if many else None}
            if isinstance(o.default, bool):
                kind = {"action": argparse.BooleanOptionalAction}
            elif o.name in NEEDED:
                kind["type"] = int
            own.add_argument("--" + o.name.replace("_", "-"), required=needed, default=argparse.SUPPRESS, **kind)
    given = vars(parser.parse_args(argv))
    return given.pop("job"), given.pop("input"), given, given.pop("out")


def main(argv: list[str] | None = None) -> int:
    job, source, options, out = parsed(argv)
    spark = recommended_builder(f"rowcraft-{job}").getOrCreate()
    df = JOBS[job](spark, source, **options)
    if out:
        df.write.parquet(out)
    else:
        df.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
