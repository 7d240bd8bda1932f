"""Per-shipment predictions: dwell time, no-show probability and net weight imputation.

Each job trains on the shipments before a cutoff date, saves the model and uses the saved copy to
score later shipments, so the output reflects out-of-sample performance.
"""

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarebook.functions.times import SECONDS_PER_DAY, SECONDS_PER_HOUR, seconds_between
from tarebook.models.effects import EffectsModel
from tarebook.operators.cohorts import filter_division
from tarebook.operators.lifecycle import departures, filter_well_formed
from tarebook.schema import BULK

# Log-scale buckets about 18% wide. Null and non-positive quantities share a separate bucket.
LOAD_SIZE_BUCKET = "coalesce(string(floor(6 * ln(planned_qty))), 'unknown')"

# Features are fitted in this order. Listing the strongest first gives the fastest convergence.
DWELL_TIME_MODEL = EffectsModel(
    traits={
        "division_size": f"concat_ws('/', division, {LOAD_SIZE_BUCKET})",
        "plant": "plant",
        "packer": "concat(plant, '/', packerid)",
        "hour": "hour(weighin_datetime)",
        "material": "material_no",
    },
    target="ln(actual_seconds)",
    prior=(math.log(SECONDS_PER_HOUR),),
    shrinkage=5.0,
)

NO_SHOW_MODEL = EffectsModel(
    traits={
        "channel": "concat_ws('/', division, distribution_channel)",
        "time_of_day": "hour(planning_datetime) DIV 2",
        "plant": "plant",
        "customer": "customer_no",
        "material": "material_no",
    },
    target="no_show",
    prior=(0.0, 1.0),
    shrinkage=6.0,
    is_chance=True,
)

FILL_RATIO_MODEL = EffectsModel(
    traits={
        "plant": "plant",
        "material": "coalesce(material_no, material_description)",
    },
    target="ln(net_weight / planned_qty)",
    prior=(0.0,),
    shrinkage=0.5,
)


def predict_dwell_times(
    shipments: DataFrame, cutoff: date, model_path: str
) -> DataFrame:
    """Predict dwell times for weigh-ins on or after `cutoff`, using features known at weigh-in.

    Effects are multiplicative, so the model fits log dwell time and estimates the median.
    """
    dwell_seconds = seconds_between("weighin_datetime", "weighout_datetime")
    labelled_df = filter_well_formed(shipments).withColumn(
        "actual_seconds",
        F.when(dwell_seconds.between(1, SECONDS_PER_DAY), dwell_seconds),
    )
    DWELL_TIME_MODEL.train(
        labelled_df.where(
            f"actual_seconds IS NOT NULL AND date(weighout_datetime) < DATE '{cutoff}'"
        ),
        model_path,
    )
    holdout_df = labelled_df.where(f"date(weighin_datetime) >= DATE '{cutoff}'")
    return DWELL_TIME_MODEL.score(holdout_df, model_path).selectExpr(
        "shipment_no",
        "plant",
        "weighin_datetime",
        "actual_seconds",
        "exp(estimate) AS predicted_seconds",
    )


def predict_no_shows(
    shipments: DataFrame, cutoff: date, last_settled: date, model_path: str
) -> DataFrame:
    """Predict the no-show probability of shipments planned from `cutoff` through `last_settled`."""
    labelled_df = filter_well_formed(shipments).withColumn(
        "no_show", F.expr("weighin_datetime IS NULL")
    )
    NO_SHOW_MODEL.train(
        labelled_df.where(f"date(planning_datetime) < DATE '{cutoff}'"), model_path
    )
    holdout_df = labelled_df.where(
        f"date(planning_datetime) BETWEEN DATE '{cutoff}' AND DATE '{last_settled}'"
    )
    return NO_SHOW_MODEL.score(holdout_df, model_path).selectExpr(
        "shipment_no",
        "plant",
        "planning_datetime",
        "no_show",
        "estimate AS probability",
    )


def impute_net_weights(
    shipments: DataFrame, cutoff: date, model_path: str
) -> DataFrame:
    """Impute bulk net weights that are missing or differ from the planned quantity by over 50%.

    Rows with valid weights on or after `cutoff` are also scored, as a `holdout` set for evaluation.
    """
    is_valid_weight = (
        "(net_weight BETWEEN 0.5 * planned_qty AND 1.5 * planned_qty) IS TRUE"
    )
    loads_df = (
        departures(filter_division(shipments, BULK))
        .where("planned_qty > 0")
        .selectExpr(
            "*",
            f"""CASE WHEN NOT ({is_valid_weight}) THEN 'imputed'
                     WHEN departure_date < DATE '{cutoff}' THEN 'learning'
                     ELSE 'holdout' END AS row_role""",
        )
    )
    FILL_RATIO_MODEL.train(loads_df.where("row_role = 'learning'"), model_path)
    return FILL_RATIO_MODEL.score(
        loads_df.where("row_role <> 'learning'"), model_path
    ).selectExpr(
        "shipment_no",
        "weighout_datetime",
        "row_role",
        "planned_qty",
        "net_weight",
        "planned_qty * exp(estimate) AS estimated_net_weight",
    )
