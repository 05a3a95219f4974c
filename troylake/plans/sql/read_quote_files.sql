SELECT file_path, price, currency, updated_at FROM decoded_files WHERE status = 'ok'
