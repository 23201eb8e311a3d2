SELECT table_name, merchant_id, row_key, reasons FROM {{judged_rows}} WHERE len(reasons) > 0
