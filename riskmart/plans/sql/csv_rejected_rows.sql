SELECT line_id, file_name, line_text, reasons FROM upload_fields WHERE reasons IS NOT NULL
