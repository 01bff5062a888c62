SELECT * FROM gate_log
