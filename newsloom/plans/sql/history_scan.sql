-- uses: stored_lines, monitor_request_plan
SELECT * FROM stored_lines WHERE keyword IN (SELECT keyword FROM monitor_request_plan)
