SELECT * EXCLUDE (service_name) FROM {decisions}
