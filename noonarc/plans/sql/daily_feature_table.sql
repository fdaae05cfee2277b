SELECT site_id, day_no,
       f[1] AS amplitude_1, f[2] AS omega_1, f[3] AS phase_1, f[4] AS fit_error_1,
       f[5] AS amplitude_2, f[6] AS omega_2, f[7] AS phase_2, f[8] AS fit_error_2,
       f[9] AS amplitude_3, f[10] AS omega_3, f[11] AS phase_3, f[12] AS fit_error_3,
       f[13] AS amplitude_4, f[14] AS omega_4, f[15] AS phase_4, f[16] AS fit_error_4,
       f[17] AS amplitude_5, f[18] AS omega_5, f[19] AS phase_5, f[20] AS fit_error_5,
       f[21] AS amplitude_6, f[22] AS omega_6, f[23] AS phase_6, f[24] AS fit_error_6,
       f[25] AS ratio_mean_1, f[26] AS ratio_std_1, f[27] AS ratio_mean_2, f[28] AS ratio_std_2,
       f[29] AS ratio_mean_3, f[30] AS ratio_std_3, f[31] AS ratio_mean_4, f[32] AS ratio_std_4,
       f[33] AS ratio_mean_5, f[34] AS ratio_std_5, f[35] AS ratio_mean_6, f[36] AS ratio_std_6,
       f[37] AS sky_mean, f[38] AS sky_std
FROM (SELECT site_id, day_no, list(feature_value ORDER BY feature_no) AS f FROM complete_day_features GROUP BY ALL)
