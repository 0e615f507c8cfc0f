from casebook.sources.requests import distinct_requests, parse_body


def land(spark, bodies, fields, string_only=False):
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "request_id long, body string")
    out = parse_body(df, fields, string_only=string_only).orderBy("request_id").collect()
    return [tuple(r)[1:] for r in out]


def test_malformed_bodies(spark):
    # Made-up request bodies covering every way a body can fail to be one JSON object.
    bad = [None, "", "   ", "[]", "null", '"text"', "123", "{bad", "{'title':'x'}", '{"title":"a"}}',
           '{"title":"a"} tail', '{"a":1},{"b":2}', '[{"title":"a"}]', '{"title":NaN}', '{"title":"x",}',
           '{"title":"a"}]', '{"title":"a"} // note']
    got = land(spark, bad, ["title"])
    assert got == [(True, None)] * len(bad)


def test_fields_by_exact_key(spark):
    bodies = [
        '{"title":"a","value":5}',
        '{"Title":"a","title":null}',
        '{}',
        '  {"title":"\\u00e1gua", "id": 9}\n',
        '{"title":"a","title":"b"}',
        '{"value":{"x":  1},"title":true}',
        '{"value":" 12.5 "}',
    ]
    got = land(spark, bodies, ["title", "value"])
    assert got == [
        (False, "a", "5"),
        (False, None, None),
        (False, None, None),
        (False, "água", None),
        (False, "b", None),
        (False, "true", '{"x":  1}'),
        (False, None, " 12.5 "),
    ]


def test_numbers_keep_their_text(spark):
    long = 'x, 1.50 \\" ' * 50000
    bodies = ['{"title":1.50,"value":1e2}', '{"title": -0.10 ,"value":12345678901234567.89}', '{"title":"1.50, 2","value":[1.5,"2"]}',
              '{"title":01}', '{"title":"%s","value":1.0}' % long, '{"title":"[1,2]","value":{"a":7}}', '{1:2}', '{"title":1.50,}']
    got = land(spark, bodies, ["title", "value"])
    assert got == [
        (False, "1.50", "1e2"),
        (False, "-0.10", "12345678901234567.89"),
        (False, "1.50, 2", '[1.5,"2"]'),
        (True, None, None),
        (False, long.replace('\\"', '"'), "1.0"),
        (False, "[1,2]", '{"a":7}'),
        (True, None, None),
        (True, None, None),
    ]


def test_objects_and_arrays_keep_their_text(spark):
    values = ['{"a": 1.50, "b":1e2}', '[ ]', '[[1.0 , {"]": "}\\"{"}],\n\t2]', '{"a":{"b":{"c":[[[ 0.0 ]]]}}}', '{"é\\u00e9": "\\/"}']
    bodies = [f'{{"id": [0.0], "title" : {v} , "value":{w}}}' for v, w in zip(values, values[::-1])]
    assert land(spark, bodies, ["title", "value"]) == [(False, v, w) for v, w in zip(values, values[::-1])]
    # The last of several equal keys counts, whatever its kind.
    bodies = ['{"title":{"a": 1},"title":"{\\"a\\":1}"}', '{"title":"[","title":[ 1 ]}', '{"t\\u0069tle":[ 1.0 ]}', '{"title":[ 1 ]}}', '{"title":[ 01 ]}']
    assert land(spark, bodies, ["title"]) == [(False, '{"a":1}'), (False, "[ 1 ]"), (False, "[ 1.0 ]"), (True, None), (True, None)]
    many = "[" + ", ".join(["[1.0]"] * 20_000) + "]"
    assert land(spark, [f'{{"title":{many}}}'], ["title"]) == [(False, many)]


def test_string_only_fields(spark):
    bodies = ['{"login":"00001234"}', '{"login":1234}', '{"login":null}', '{"id":"x"}', '{"login":["a"]}', '{"login":" a "}']
    got = land(spark, bodies, ["login"], string_only=True)
    assert got == [(False, "00001234"), (False, None), (False, None), (False, None), (False, None), (False, " a ")]


def test_distinct_requests_keeps_one_copy(spark):
    rows = [(1, "a"), (1, "a"), (2, "b"), (3, None), (3, None)]
    df = spark.createDataFrame(rows, "request_id long, body string")
    assert sorted(tuple(r) for r in distinct_requests(df).collect()) == [(1, "a"), (2, "b"), (3, None)]
