"""Complete jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the stored collections (``product_docs``, ``order_docs``,
``user_docs``), the upload folder listing (``upload_store``), the request log
(``http_requests``) and the uploaded file parts (``upload_parts``), each as
``<name>.parquet``.  Jobs that must persist a table write it under a fresh
run folder inside the session's checkpoint folder and return what they wrote.
"""
