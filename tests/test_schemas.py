"""Output schemas of the jobs that only read: names, order and types are part of their API."""

import pytest

from hirelake import entrypoints as ep

SCHEMAS = {
    "upsert":
        "struct<id:bigint,name:string,hire_datetime:timestamp,department_id:bigint,"
        "job_id:bigint>",
    "restore_changes": "struct<id:bigint,action:string>",
    "normalize_backup_text":
        "struct<id:bigint,name:string,hire_datetime:string,department_id:bigint,"
        "job_id:bigint>",
    "timestamp_encode": "struct<id:bigint,text:string,legacy:string>",
    "timestamp_decode": "struct<id:bigint,hire_datetime:timestamp>",
    "csv_scan":
        "struct<line_no:bigint,id:string,name:string,hire_datetime:string,"
        "department_id:string,job_id:string>",
    "null_row_split": "struct<line_no:bigint,accepted:boolean,reason:string>",
    "csv_constraint_check": "struct<line_no:bigint,column_name:string,problem:string>",
    "conditional_count_pivot":
        "struct<department_id:bigint,job_id:bigint,q1:bigint,q2:bigint,q3:bigint,"
        "q4:bigint>",
    "group_count": "struct<id:bigint,department:string,hired:bigint>",
    "mean_of_group_counts": "struct<departments:bigint,hires:bigint,avg_hires:double>",
    "unpivot": "struct<department:string,job:string,quarter:string,hires:bigint>",
    "group_sum": "struct<quarter:string,job:string,hires:bigint>",
    "load_summary":
        "struct<batch_id:bigint,table_name:string,records:bigint,aborted:boolean,"
        "inserted:bigint,rejected:bigint,success:boolean,message:string>",
    "failed_records": "struct<batch_id:bigint,ordinal:int,reason:string,record:variant>",
    "reject_reasons": "struct<table_name:string,reason:string,n:bigint>",
    "json_batch_scan": "struct<batch_id:bigint,table_name:string,ordinal:int,record:variant>",
    "project_columns": "struct<batch_id:bigint,ordinal:int,record:variant>",
    "required_keys_split": "struct<batch_id:bigint,ordinal:int,accepted:boolean,reason:string>",
    "timestamp_split": "struct<batch_id:bigint,ordinal:int,status:string,hire_datetime:timestamp>",
    "foreign_key_split":
        "struct<batch_id:bigint,ordinal:int,department_ok:boolean,job_ok:boolean,"
        "reason:string>",
    "column_constraint_check":
        "struct<batch_id:bigint,ordinal:int,column_name:string,problem:string>",
    "unique_key_check":
        "struct<batch_id:bigint,table_name:string,value:string,occurrences:bigint,"
        "stored:boolean>",
    "hires_by_quarter":
        "struct<department:string,job:string,q1:bigint,q2:bigint,q3:bigint,q4:bigint>",
    "departments_above_average": "struct<id:bigint,department:string,hired:bigint>",
    "quarter_chart_data": "struct<quarter:string,department:string,hires:bigint>",
    "above_average_chart_data":
        "struct<department:string,hired:bigint,avg_hires:double,label:string>",
    "quarter_chart_error_bars":
        "struct<quarter:string,department:string,hires:bigint,jobs:bigint,low:double,"
        "high:double>",
    "hires_by_quarter_all_years":
        "struct<year:int,department:string,job:string,q1:bigint,q2:bigint,q3:bigint,"
        "q4:bigint>",
    "departments_above_average_by_year":
        "struct<year:int,id:bigint,department:string,hired:bigint,avg_hires:double>",
    "decimal_label": "struct<year:int,avg_hires:double,label:string>",
    "threshold_join": "struct<id:bigint,job:string,hired:bigint,avg_hires:double>",
    "date_parts": "struct<id:bigint,year:int,quarter:int>",
    "case_when": "struct<id:bigint,in_q1:int,in_q2:int,in_q3:int,in_q4:int>",
    "sort_by_names": "struct<position:bigint,id:bigint,department:string,job:string>",
    "sort_by_count_desc": "struct<position:bigint,id:bigint,department:string,hired:bigint>",
    "redelivered_batches":
        "struct<batch_id:bigint,deliveries:bigint,first_arrived_at:timestamp,"
        "last_arrived_at:timestamp,same_body:boolean>",
    "next_id": "struct<table_name:string,next_id:bigint>",
    "assign_ids": "struct<batch_id:bigint,ordinal:int,id:bigint>",
    "table_scan":
        "struct<id:bigint,name:string,hire_datetime:timestamp,department_id:bigint,"
        "job_id:bigint>",
    "star_join":
        "struct<id:bigint,name:string,hire_datetime:timestamp,department:string,"
        "job:string>",
    "year_filter":
        "struct<id:bigint,name:string,hire_datetime:timestamp,department_id:bigint,"
        "job_id:bigint>",
}


@pytest.mark.parametrize("name", sorted(SCHEMAS))
def test_output_schema(spark, data_dir, name):
    df = getattr(ep, name)(spark, f"{data_dir}/sf0.001")
    assert df.schema.simpleString() == SCHEMAS[name]
