import os


def test_point_writer_batches(spark, tmp_path):
    from rivulet.streaming.sinks import PointWriter
    out = str(tmp_path)

    def send(lines):
        import os
        import uuid
        with open(os.path.join(out, uuid.uuid4().hex), "w") as f:
            f.write("\n".join(lines))

    df = spark.range(25).selectExpr("concat('m value=', id, ' 0') AS line").repartition(2)
    PointWriter(send, batch_size=10)(df, 0)
    import os
    files = [open(os.path.join(out, f)).read().split("\n") for f in os.listdir(out)]
    assert sum(len(f) for f in files) == 25 and max(len(f) for f in files) <= 10
