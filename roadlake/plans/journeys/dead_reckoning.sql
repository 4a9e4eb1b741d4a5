-- uses: reckoned_steps
SELECT journey_id, step_no, latitude, longitude FROM reckoned_steps
