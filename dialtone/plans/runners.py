"""Runnable jobs: each function takes ``(spark, base_dir)`` and returns its result DataFrame.

``base_dir`` holds the input tables as ``<name>.parquet``.  Jobs that
save output write under the shared folder named by ``spark.checkpoint.dir``
(see ``dialtone.session.table_path``), replacing earlier output.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dialtone.operators.events import call_events, sms_events
from dialtone.operators.boosting import rows_of
from dialtone.operators.contributions import contributions, node_scores
from dialtone.operators.roster import attach_features, melt_features
from dialtone.plans import (activity, call_older, call_profiles, call_timing, calls, contact_sets, contacts, documents, drift,
                            evaluation, matrix, models, sms, web)
from dialtone.session import table_path
from dialtone.sources import ingest
from dialtone.sources.readers import FirstDays, TableSource
from dialtone.sources.tables import read_table_back, write_delimited, write_feature_table, write_table
from dialtone.streaming import contact_sessions, daily_activity


def _src(spark: SparkSession, base_dir: str) -> TableSource:
    return TableSource(spark, base_dir)


def _roster(src: TableSource) -> DataFrame:
    return src.subscribers().select("uid")


# ---- call features ---------------------------------------------------------------------------

def _call_block(spark, base_dir, builder, ratios):
    src = _src(spark, base_dir)
    agg = calls.CallAggregates(call_events(src.calls()))
    return calls.roster_block(_roster(src), builder(agg), ratios)


def call_activity_counts(spark, base_dir):
    return _call_block(spark, base_dir, calls.activity_counts, calls.ACTIVITY_RATIOS)


def call_contact_diversity(spark, base_dir):
    return _call_block(spark, base_dir, calls.contact_diversity, calls.DIVERSITY_RATIOS)


def call_popularity_features(spark, base_dir):
    return _call_block(spark, base_dir, calls.popularity_features, [])


def call_duration_features(spark, base_dir):
    return _call_block(spark, base_dir, calls.duration_features, calls.DURATION_RATIOS)


def call_gap_stats(spark, base_dir):
    return _call_block(spark, base_dir, calls.gap_stats, [])


def call_features_job(spark, base_dir):
    """Call log to the 54 call features per subscriber, written as a table."""
    src = _src(spark, base_dir)
    return write_feature_table(calls.call_features(src.calls(), _roster(src)), table_path(spark, base_dir, "call_features"))


def _profile(which):
    def run(spark, base_dir):
        src = _src(spark, base_dir)
        return call_profiles.single_profile(src.calls(), _roster(src), which)
    run.__name__ = f"call_{which}_profile"
    return run


call_daily_count_profile = _profile("daily_count")
call_hourly_profile = _profile("hourly")
call_weekly_profile = _profile("weekly")
call_weekday_profile = _profile("weekday")
call_daily_contacts_profile = _profile("daily_contacts")
call_daily_active_hours_profile = _profile("daily_active_hours")
call_daily_popularity_profile = _profile("daily_popularity")
call_daily_minutes_profile = _profile("daily_minutes")
call_daily_long_number_profile = _profile("daily_long_number")
call_active_day_gaps = _profile("active_day_gaps")


def call_profile_features_job(spark, base_dir):
    """Call log to the 150 profile and day-gap features, written wide and returned as feature rows."""
    src = _src(spark, base_dir)
    wide = write_feature_table(call_profiles.call_profile_features(src.calls(), _roster(src)),
                               table_path(spark, base_dir, "call_profile_features"))
    return melt_features(wide)


def call_popularity_raw_counts(spark, base_dir):
    src = _src(spark, base_dir)
    return call_older.popularity_raw_counts(src.calls(), _roster(src))


def call_direction_ratios_older(spark, base_dir):
    src = _src(spark, base_dir)
    return call_older.direction_ratios(src.calls(), _roster(src))


def call_features_older_recipe(spark, base_dir):
    src = _src(spark, base_dir)
    return call_older.older_call_features(src.calls(), _roster(src))


def call_features_older_extended(spark, base_dir):
    """The older call recipe with its extra features: direction ratios, type and length splits (46 columns)."""
    src = _src(spark, base_dir)
    return call_older.older_call_features(src.calls(), _roster(src), extended=True)


def call_weekday_profile_older(spark, base_dir):
    """The older recipe's calls per weekday with max, min, mean and std, day 0 left uncounted."""
    src = _src(spark, base_dir)
    return call_older.weekday_profile(src.calls(), _roster(src))


def call_direction_daily_profiles(spark, base_dir):
    """Outgoing and incoming calls per day 1..45 per subscriber, summarized, as feature rows."""
    src = _src(spark, base_dir)
    return melt_features(call_profiles.direction_daily_profiles(src.calls(), _roster(src)))


def counterparty_popularity(spark, base_dir):
    return contacts.counterparty_popularity(_src(spark, base_dir).calls())


def call_time_decode(spark, base_dir):
    return contacts.call_time_decode(_src(spark, base_dir).calls())


def user_contact_edges(spark, base_dir):
    src = _src(spark, base_dir)
    return contacts.user_contact_edges(src.calls(), src.sms(), src.subscribers())


def contact_risk_exposure(spark, base_dir):
    """How far each subscriber's counterparties are shared with others already labelled risky."""
    src = _src(spark, base_dir)
    return contacts.contact_risk_exposure(src.calls(), src.sms(), _roster(src), src.labels())


def contact_risk_propagation(spark, base_dir):
    """Known risk labels spread through shared contacts over any number of hops."""
    src = _src(spark, base_dir)
    return contact_sets.spread_risk(src.calls(), src.sms(), _roster(src), src.labels())


def rolling_week_contacts(spark, base_dir):
    """Distinct contacts of the last seven days, per subscriber and day."""
    src = _src(spark, base_dir)
    return contact_sets.rolling_contacts(src.calls(), src.sms(), _roster(src))


def similar_contact_sets(spark, base_dir):
    """Pairs of subscribers who share at least half of their contacts, as one person with two subscriptions would."""
    src = _src(spark, base_dir)
    return contact_sets.similar_contact_sets(src.calls(), src.sms())


# ---- activity totals -------------------------------------------------------------------------

def activity_cube(spark, base_dir):
    """Calls, messages and active subscribers by cohort, direction, weekday and carrier, with all subtotals."""
    src = _src(spark, base_dir)
    return activity.activity_cube(src.calls(), src.sms(), src.subscribers(), src.carriers())


def contact_sketch_table(spark, base_dir):
    """Store a summary per subscriber and day, and answer every range of days from the stored summaries."""
    src, path = _src(spark, base_dir), table_path(spark, base_dir, "contact_sketches")
    sketches = activity.contact_sketches(src.calls())
    # A day's summaries go to a few files of even size instead of one from every task.
    write_table(sketches.hint("rebalance", "day"), path, partition_by="day")
    return activity.contacts_of_all_ranges(read_table_back(spark, path, sketches.schema), src.subscribers())


# ---- SMS features ----------------------------------------------------------------------------

def _sms_block(which):
    def run(spark, base_dir):
        src = _src(spark, base_dir)
        return sms.sms_block(src.sms(), _roster(src), which)
    return run


sms_counts_and_ratios = _sms_block("counts")
sms_contact_features = _sms_block("contacts")
sms_peak_counts = _sms_block("peaks")
sms_gap_stats = _sms_block("gaps")
sms_hourly_contacts_profile = _sms_block("hourly_contacts")


def sms_time_profiles(spark, base_dir):
    return melt_features(_sms_block("time_profiles")(spark, base_dir))


def sms_daily_direction_profiles(spark, base_dir):
    return melt_features(_sms_block("direction_profiles")(spark, base_dir))


def sms_features_job(spark, base_dir):
    """SMS log to the 169 SMS features, written wide and returned as feature rows."""
    src = _src(spark, base_dir)
    wide = write_feature_table(sms.sms_features(src.sms(), _roster(src)), table_path(spark, base_dir, "sms_features"))
    return melt_features(wide)


def sms_features_older_extended(spark, base_dir):
    """The older SMS recipe with its extra features: distinct lengths, active days and hours, messages per day."""
    src = _src(spark, base_dir)
    return sms.older_sms_features(src.sms(), _roster(src), extended=True)


def sms_time_decode(spark, base_dir):
    return contacts.sms_time_decode(_src(spark, base_dir).sms())


def sms_carrier_tagging(spark, base_dir):
    src = _src(spark, base_dir)
    return sms.carrier_tagging(src.sms(), src.carriers(), src.subscribers())


def sms_popularity_raw_counts(spark, base_dir):
    src = _src(spark, base_dir)
    return sms.popularity_raw_counts(src.sms(), _roster(src))


def sms_features_older_recipe(spark, base_dir):
    src = _src(spark, base_dir)
    return sms.older_sms_features(src.sms(), _roster(src))


# ---- web features ----------------------------------------------------------------------------

def web_usage_features(spark, base_dir):
    src = _src(spark, base_dir)
    return web.usage_block(src.web(), _roster(src))


def web_daily_profiles(spark, base_dir):
    src = _src(spark, base_dir)
    return melt_features(web.profiles_block(src.web(), _roster(src)))


def web_features_job(spark, base_dir):
    """Web log to the 371 usage features, written wide and returned as feature rows."""
    src = _src(spark, base_dir)
    wide = write_feature_table(web.web_features(src.web(), _roster(src)), table_path(spark, base_dir, "web_features"))
    return melt_features(wide)


def web_name_popularity(spark, base_dir):
    return web.name_popularity(_src(spark, base_dir).web())


def web_site_count_older(spark, base_dir):
    src = _src(spark, base_dir)
    return web.site_count_older(src.web(), _roster(src))


# ---- ingest, roster, storage -----------------------------------------------------------------

def _ingest(spark, base_dir, name, valid, bad):
    write_table(bad, table_path(spark, base_dir, f"{name}_quarantine"))
    return write_feature_table(valid, table_path(spark, base_dir, f"{name}_valid"))


def call_log_ingest(spark, base_dir):
    valid, bad = ingest.validate_call_log(_src(spark, base_dir).calls())
    return _ingest(spark, base_dir, "call_log", valid, bad)


def sms_log_ingest(spark, base_dir):
    valid, bad = ingest.validate_sms_log(_src(spark, base_dir).sms())
    return _ingest(spark, base_dir, "sms_log", valid, bad)


def web_log_ingest(spark, base_dir):
    valid, bad = ingest.validate_web_log(_src(spark, base_dir).web())
    return _ingest(spark, base_dir, "web_log", valid, bad)


def risk_label_ingest(spark, base_dir):
    src = _src(spark, base_dir)
    valid, bad = ingest.validate_labels(src.labels(), src.subscribers())
    write_table(bad, table_path(spark, base_dir, "risk_labels_quarantine"))
    out = write_feature_table(valid, table_path(spark, base_dir, "risk_labels_valid"))
    write_table(ingest.class_counts(out), table_path(spark, base_dir, "risk_labels_class_counts"))
    return out


def subscriber_roster(spark, base_dir):
    src = _src(spark, base_dir)
    return ingest.build_roster(src.subscribers(), src.labels())


def feature_table_roundtrip(spark, base_dir):
    cols = ["uid", "user_call_num", "user_call_out_num", "user_call_in_num", "user_call_out_num_ratio"]
    table = call_activity_counts(spark, base_dir).select(*cols)
    path = table_path(spark, base_dir, "call_activity_roundtrip")
    write_table(table, path)
    return read_table_back(spark, path, table.schema)


def user_feature_matrix_job(spark, base_dir, with_profiles: bool = False):
    """Join the channel feature tables onto the roster, zero-fill, write, return feature rows.

    ``with_profiles`` adds the 150 call profile features to the 594 of the three channels.
    """
    src = _src(spark, base_dir)
    return melt_features(matrix.materialized_matrix(spark, src, with_profiles))


def cohort_drift_report(spark, base_dir):
    """Compare every feature's distribution in each cohort to be scored with the training cohort's."""
    src = _src(spark, base_dir)
    drift_rows = drift.cohort_drift(matrix.materialized_matrix(spark, src), src.subscribers())
    return write_feature_table(drift_rows, table_path(spark, base_dir, "cohort_drift"))


def call_back_delay(spark, base_dir):
    return call_timing.call_back_delay(_src(spark, base_dir).calls())


def simultaneous_calls(spark, base_dir):
    return call_timing.simultaneous_calls(_src(spark, base_dir).calls())


def _log_folders(base_dir):
    # A pattern that fits one name matches a single file as well as a folder of files.
    return {name: f"{base_dir.rstrip('/')}/{name}.parque[t]" for name in ("call_log", "sms_log", "web_log")}


def contact_session_stream_job(spark, base_dir):
    """Bring the table of contact sessions up to date with the calls and messages in ``base_dir`` and return it.

    A later run reads only the files that arrived since.
    """
    table = table_path(spark, base_dir, "contact_sessions")
    contact_sessions.contact_session_stream(
        spark, _log_folders(base_dir), table, table_path(spark, base_dir, "contact_sessions_checkpoint")).awaitTermination()
    return contact_sessions.current_sessions(spark, table)


def daily_activity_stream_job(spark, base_dir):
    """Bring the table of daily activity up to date with the logs in ``base_dir`` and return it.

    A later run reads only the files that arrived since.
    """
    table = table_path(spark, base_dir, "daily_activity")
    daily_activity.daily_activity_stream(
        spark, _log_folders(base_dir), table, table_path(spark, base_dir, "daily_activity_checkpoint")).awaitTermination()
    return daily_activity.current_activity(spark, table)


def subscriber_documents(spark, base_dir):
    """Store one nested document of all features per subscriber and return the documents as JSON text."""
    src = _src(spark, base_dir)
    tables = matrix.build_feature_tables(spark, src)
    members = dict(zip(("calls", "messages", "web"), [tables[t] for t in matrix.FEATURE_TABLES], strict=True))
    stored = write_feature_table(documents.feature_documents(_roster(src), members),
                                 table_path(spark, base_dir, "subscriber_documents"))
    return stored.select("uid", F.to_json("document").alias("document"), F.col("calls_values").alias("call_values"),
                         F.col("messages_values").alias("sms_values"), "web_values")


def training_set_assembly(spark, base_dir):
    src = _src(spark, base_dir)
    m = matrix.materialized_matrix(spark, src)
    labelled = matrix.training_rows(m, src.labels())
    return melt_features(labelled, ["uid", "label"])


# ---- models ----------------------------------------------------------------------------------

def _training(spark, base_dir):
    src = _src(spark, base_dir)
    m = matrix.materialized_matrix(spark, src)
    names = matrix.feature_names(m)
    train = matrix.training_rows(m, src.labels())
    return src, m, names, models.assemble(train, names)


def _oof(factory):
    def run(spark, base_dir):
        src, _, _, data = _training(spark, base_dir)
        return models.out_of_fold(factory(), data, models.make_folds(src.labels()))
    return run


oof_scores_weighted_boosted_trees = _oof(models.weighted_boosted_trees)
oof_scores_boosted_trees = _oof(models.boosted_trees)
oof_scores_shallow_boosted_trees = _oof(models.shallow_boosted_trees)
oof_scores_random_forest = _oof(models.random_forest)
oof_scores_logistic = _oof(models.Logistic)


def feature_importance_ranking(spark, base_dir, fold: int | None = None, folds: DataFrame | None = None, by: str = "gain"):
    """All features by importance, fitted on all labelled users or, with ``fold``, on those outside that fold.

    ``folds`` (``uid, fold``) takes the place of folds drawn from the labels.
    Importance is what a feature's splits gain, or their number (``by="splits"``).
    """
    src, _, names, data = _training(spark, base_dir)
    if fold is not None:
        outside = (folds or models.make_folds(src.labels())).where(F.col("fold") != fold)
        data = data.join(outside.select("uid"), "uid", "left_semi")
    return models.importance_table(spark, models.weighted_boosted_trees().fit(data), names, by=by)


def top_feature_selection(spark, base_dir, k: int = models.TOP_K, fold: int | None = None, folds: DataFrame | None = None):
    """The ``k`` most important features; ``fold`` and ``folds`` as in ``feature_importance_ranking``."""
    return models.top_features(feature_importance_ranking(spark, base_dir, fold, folds), k)


def stratified_folds(spark, base_dir):
    return models.make_folds(_src(spark, base_dir).labels())


def feature_set_evaluation_job(spark, base_dir, selection: str | None = None, k: int = models.TOP_K):
    """Cross-validate the blend, write its report and the feature ranking, return the metrics row.

    With ``selection`` ("in_fold" or "before_cv") the boosters see only the
    ``k`` most important features, chosen inside each training fold or once
    on all labelled users (see ``models.out_of_fold_with_selection``).
    """
    src, _, names, data = _training(spark, base_dir)
    folds = models.make_folds(src.labels())
    kept = models.kept_per_fold(data, folds, names, k, [selection])[0] if selection else None
    boosters = [models.weighted_boosted_trees(), models.boosted_trees()]
    scores, (full_model,) = models.cross_validate(data, folds, [(b, kept) for b in boosters], [models.Fit(boosters[0])])
    blend = evaluation.weighted_blend(*scores).select("uid", "label", "proba")
    blend = write_feature_table(blend, table_path(spark, base_dir, "evaluation_oof_scores"))
    report = evaluation.classification_report(evaluation.apply_threshold(blend, evaluation.BLEND_THRESHOLD))
    write_table(report, table_path(spark, base_dir, "evaluation_report"))
    ranking = models.importance_table(spark, full_model, names)
    write_table(ranking, table_path(spark, base_dir, "evaluation_feature_ranking"))
    return evaluation.composite_score(blend, evaluation.BLEND_THRESHOLD)


def selected_feature_evaluation(spark, base_dir, k: int = models.TOP_K):
    """Cross-validate the blend on the ``k`` best features, chosen in each training fold or once beforehand.

    The difference between the two rows shows how much the second protocol
    flatters the score.  Scores and kept features of both are written too.
    """
    src, _, names, data = _training(spark, base_dir)
    folds = models.make_folds(src.labels())
    boosters = [models.weighted_boosted_trees(), models.boosted_trees()]
    kept = dict(zip(models.PROTOCOLS, models.kept_per_fold(data, folds, names, k), strict=True))
    scores, _ = models.cross_validate(data, folds, [(b, kept[p]) for p in models.PROTOCOLS for b in boosters])
    rows = []
    for number, protocol in enumerate(models.PROTOCOLS):
        chosen = [(f, names[i]) for f, positions in enumerate(kept[protocol]) for i in positions]
        write_table(spark.createDataFrame(chosen, "fold int, feature string"),
                    table_path(spark, base_dir, f"selected_features_{protocol}"))
        blend = evaluation.weighted_blend(*scores[2 * number:2 * number + 2]).select("uid", "label", "proba")
        blend = write_feature_table(blend, table_path(spark, base_dir, f"selected_features_{protocol}_scores"))
        rows.append(evaluation.composite_score(blend, evaluation.BLEND_THRESHOLD).select(
            F.lit(protocol).alias("protocol"), "f1", "auc", "score", "predicted_positives"))
    return reduce(DataFrame.unionByName, rows)


def feature_channel_comparison_job(spark, base_dir):
    """Cross-validate one model on each log's features, on all together and with the call profiles added.

    One metrics row per feature set, on the same folds.  Scores, per-class
    report and feature ranking of each set are written too.
    """
    src = _src(spark, base_dir)
    tables = matrix.build_feature_tables(spark, src, with_profiles=True)
    wide = write_feature_table(matrix.user_feature_matrix(src.subscribers(), list(tables.values())),
                               table_path(spark, base_dir, "user_feature_matrix_with_profiles"))
    call, sms_names, web_names, profiles = [matrix.feature_names(tables[t]) for t in (
        *matrix.FEATURE_TABLES, "call_profile_features")]
    together = call + sms_names + web_names
    sets = {"call": call, "sms": sms_names, "web": web_names, "all": together, "all_with_profiles": together + profiles}
    train = write_feature_table(matrix.training_rows(wide, src.labels()), table_path(spark, base_dir, "channel_training"))
    folds = models.make_folds(train.select("uid", "label"))

    names = together + profiles
    data = models.assemble(train, names)
    at = {name: [names.index(f) for f in features] for name, features in sets.items()}
    booster = models.boosted_trees()
    scores, rankers = models.cross_validate(data, folds, [(booster, [at[name]] * 5) for name in sets],
                                            [models.Fit(booster, features=tuple(at[name])) for name in sets])

    def evaluate(name: str, scores: DataFrame, ranker) -> DataFrame:
        scores = write_feature_table(scores, table_path(spark, base_dir, f"channel_{name}_scores"))
        write_table(evaluation.classification_report(evaluation.apply_threshold(scores, evaluation.BLEND_THRESHOLD)),
                    table_path(spark, base_dir, f"channel_{name}_report"))
        ranking = models.importance_table(spark, ranker, names, at[name])
        write_table(ranking, table_path(spark, base_dir, f"channel_{name}_ranking"))
        users = scores.select(F.count(F.lit(1))).scalar()
        return evaluation.composite_score(scores, evaluation.BLEND_THRESHOLD).select(
            F.lit(name).alias("feature_set"), F.lit(len(at[name])).cast("bigint").alias("features"),
            users.alias("users"), "f1", "auc", "score", "predicted_positives")

    with ThreadPoolExecutor(max_workers=len(sets)) as pool:
        return reduce(DataFrame.unionByName, pool.map(evaluate, sets, scores, rankers))


def model_comparison_job(spark, base_dir):
    """One metrics row per model on shared folds, and one for their mean."""
    src, _, _, data = _training(spark, base_dir)
    folds = models.make_folds(src.labels())
    weighted, default, shallow, sampled, forest = models.out_of_fold_many(
        [models.weighted_boosted_trees(), models.boosted_trees(), models.shallow_boosted_trees(),
         models.sampled_shallow_boosted_trees(), models.random_forest()], data, folds)
    blend = evaluation.weighted_blend(weighted, default).select("uid", "label", "proba")
    write_table(sampled, table_path(spark, base_dir, "comparison_sampled_shallow_boosted_trees"))
    ensemble = evaluation.mean_ensemble([blend, shallow, sampled, forest])
    rows = []
    for name, scores, t in (("blend", blend, evaluation.BLEND_THRESHOLD),
                            ("shallow_boosted_trees", shallow, evaluation.MODEL_THRESHOLD),
                            ("random_forest", forest, evaluation.MODEL_THRESHOLD),
                            ("ensemble", ensemble, evaluation.MODEL_THRESHOLD)):
        scores = write_feature_table(scores, table_path(spark, base_dir, f"comparison_{name}"))
        m = evaluation.composite_score(scores, t)
        rows.append(m.select(F.lit(name).alias("model"), "f1", "auc", "score"))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def _fit_blend_and_score(train_data, cohort_data, features=None):
    """Fit both boosters on the labelled users and blend their scores of the cohort."""
    boosters = [models.weighted_boosted_trees(), models.boosted_trees()]
    return evaluation.weighted_blend(*models.fit_and_score(boosters, train_data, cohort_data, features))


def risk_scoring_job(spark, base_dir):
    """Select the top features, fit both boosters on labelled users, blend, threshold and rank test B."""
    src, m, names, data = _training(spark, base_dir)
    top = models.top_indices(models.weighted_boosted_trees().fit(data), names)
    cohort_users = src.subscribers().where(F.col("split") == "test_b").select("uid")
    cohort = models.assemble(m.join(cohort_users, "uid", "left_semi"), names)
    scores = _fit_blend_and_score(data, cohort, top).select("uid", "proba")
    ranked = write_feature_table(evaluation.rank_by_risk(scores, evaluation.FINAL_THRESHOLD),
                                 table_path(spark, base_dir, "risk_ranking"))
    write_delimited(ranked.orderBy("rank").select("uid", "label"), table_path(spark, base_dir, "risk_submission"))
    write_table(evaluation.label_distribution(ranked, "label"), table_path(spark, base_dir, "risk_predicted_classes"))
    return ranked


def pseudo_label_retraining_job(spark, base_dir):
    """Score unlabelled users, keep confident ones as labels, refit on both and rescore test B."""
    src, m, names, data = _training(spark, base_dir)
    unlabelled = src.subscribers().where(F.col("split").isin("test_a", "test_b")).select("uid", "split")
    pool = models.assemble(m.join(unlabelled.select("uid"), "uid", "left_semi"), names)
    round1 = write_feature_table(_fit_blend_and_score(data, pool).select("uid", "proba"),
                                 table_path(spark, base_dir, "pseudo_round1_scores"))
    pseudo = evaluation.select_pseudo_labels(round1)
    pseudo = pseudo.join(src.labels().select("uid"), "uid", "left_anti")
    write_table(pseudo.select("uid", "label"), table_path(spark, base_dir, "pseudo_labels"), fmt="csv")
    pseudo = read_table_back(spark, table_path(spark, base_dir, "pseudo_labels"), "uid string, label int", fmt="csv")
    write_table(pseudo.agg(F.count(F.lit(1)).alias("pseudo_labels")), table_path(spark, base_dir, "pseudo_label_count"))
    augmented = evaluation.augment_labels(src.labels(), pseudo)
    train2 = models.assemble(matrix.training_rows(m, augmented.select("uid", "label")), names)
    test_b = src.subscribers().where(F.col("split") == "test_b").select("uid")
    cohort = models.assemble(m.join(test_b, "uid", "left_semi"), names)
    scores = _fit_blend_and_score(train2, cohort).select("uid", "proba")
    flagged = scores.join(pseudo.select("uid", F.lit(1).alias("is_pseudo")), "uid", "left")
    out = flagged.select("uid", "proba", (F.col("proba") >= evaluation.FINAL_THRESHOLD).cast("int").alias("label"),
                         F.coalesce(F.col("is_pseudo"), F.lit(0)).cast("int").alias("is_pseudo"))
    out = write_feature_table(out, table_path(spark, base_dir, "pseudo_final_scores"))
    ranked = evaluation.rank_by_risk(out.select("uid", "proba"), evaluation.FINAL_THRESHOLD)
    write_delimited(ranked.orderBy("rank").select("uid", "label"), table_path(spark, base_dir, "pseudo_submission"))
    return out


def risk_reason_report_job(spark, base_dir):
    """Score the test B users and say which features raised or lowered each one's risk, and by how much."""
    src, m, names, data = _training(spark, base_dir)
    model = models.weighted_boosted_trees().fit(data)
    cohort = m.join(src.subscribers().where(F.col("split") == "test_b").select("uid"), "uid", "left_semi")
    found = contributions(rows_of(models.assemble(cohort, names), "uid"), model, node_scores(rows_of(data), model), names)
    order = Window.partitionBy("uid").orderBy(F.desc("contribution"), "feature")
    report = found.select("uid", "feature", "value", "contribution",
                          F.row_number().over(order).cast("bigint").alias("reason_rank"), "proba")
    return write_feature_table(report, table_path(spark, base_dir, "risk_reasons"))


def early_detection_job(spark, base_dir, last_days=(7, 14, 28, 45)):
    """Cross-validate the class-weighted trees on only the first days of the logs, one metrics row per ``last_days``.

    Every feature is rebuilt from the rows up to that day.  The folds are the same for all.
    Out-of-fold scores are written too.
    """
    src = _src(spark, base_dir)
    labels = src.labels().join(_roster(src), "uid", "left_semi")
    early = [FirstDays(src, last_day) for last_day in last_days]
    with ThreadPoolExecutor(max_workers=len(early)) as pool:
        matrices = list(pool.map(lambda part: matrix.materialized_matrix(spark, part), early))
    wide, names, active = labels.select("uid", "label"), [], []
    for part, m in zip(early, matrices, strict=True):
        features = matrix.feature_names(m)
        names.append([f"{f}_until_{part.last_day}" for f in features])
        wide = wide.join(m.select("uid", *[F.col(f).alias(name) for f, name in zip(features, names[-1], strict=True)]), "uid")
        seen = reduce(DataFrame.union, [log.select("uid") for log in (part.calls(), part.sms(), part.web())])
        active.append(labels.join(seen, "uid", "left_semi").select(F.count(F.lit(1))).scalar())
    wide = write_feature_table(wide, table_path(spark, base_dir, "early_detection_training"))
    folds = models.make_folds(labels)
    # Fitted side by side, each only with the features of its days.
    with ThreadPoolExecutor(max_workers=len(early)) as pool:
        scores = list(pool.map(lambda own: models.out_of_fold(models.weighted_boosted_trees(), models.assemble(wide, own), folds), names))
    rows = []
    for last_day, found, users in zip(last_days, scores, active, strict=True):
        found = write_feature_table(found, table_path(spark, base_dir, f"early_detection_scores_{last_day}"))
        rows.append(evaluation.composite_score(found, evaluation.BLEND_THRESHOLD).select(
            F.lit(last_day).alias("last_day"), found.select(F.count(F.lit(1))).scalar().alias("users"), users.alias("active_users"),
            "f1", "auc", "score", "predicted_positives"))
    return reduce(DataFrame.unionByName, rows)
