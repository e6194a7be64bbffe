"""RangeScaler and NetworkClassifier as MLlib pipeline stages."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler

from assaynet.ml import NetworkClassifier, RangeScaler
from tests import toy
from tests.comparison import assert_same_rows, to_tuples


def test_fitted_pipeline_classifies_and_round_trips_through_save_and_load(
    spark, tmp_path
):
    df = toy.create_separable_examples(spark, 1000).selectExpr(
        "row_id",
        "double(label) AS label",
        "split = 'valid' AS held_out",
        "features[1] * 900 AS area",
        "40D AS constant",
    )
    classifier = NetworkClassifier(
        hiddenLayers=[8],
        learningRate=0.05,
        batchSize=2,
        validationIndicatorCol="held_out",
        patience=1,
    )
    stages = [
        VectorAssembler(inputCols=["area", "constant"], outputCol="readings"),
        RangeScaler(inputCol="readings", outputCol="features"),
        classifier,
    ]
    Pipeline(stages=stages).save(f"{tmp_path}/unfitted")
    model = Pipeline.load(f"{tmp_path}/unfitted").fit(df)
    assert model.stages[-1].history.filter("stop_reason IS NOT NULL").count() == 1

    predictions_df = model.transform(df)
    assert predictions_df.filter("prediction = label AND features[1] = 0").count() > 930
    model.save(f"{tmp_path}/fitted")
    reloaded_df = PipelineModel.load(f"{tmp_path}/fitted").transform(df)
    columns = ["row_id", "probability", "prediction"]
    assert_same_rows(
        to_tuples(reloaded_df.select(*columns)),
        to_tuples(predictions_df.select(*columns)),
    )


def test_multiclass_model_predicts_most_probable_class(spark):
    df = toy.create_separable_examples(spark, 900).selectExpr(
        "features", "int(features[1] * 3) AS label"
    )
    classifier = NetworkClassifier(numClasses=3, learningRate=0.05, batchSize=2)
    model = classifier.fit(df, {classifier.epochs: 8})
    assert model.history.count() == 8
    assert model.transform(df).filter("prediction = label").count() > 750
