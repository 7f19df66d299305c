SELECT * FROM {{entry_exit_pages}}
