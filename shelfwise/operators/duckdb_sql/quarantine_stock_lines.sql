SELECT file_name, line_no, line FROM {stock_lines} WHERE NOT blank AND NOT valid
